"""Column names and types of the purchasing tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 columns of an order line, in table order.
LINE_COLUMNS = [
    "cutoff_date", "supplier_id", "order_date", "order_no", "category_code", "category_desc", "amount",
    "file_no", "funding_source", "expense_code", "expense_desc", "quantity", "item_type", "resource_type",
    "function_name", "goal_code", "program_code", "subprogram_code",
]

# The reporting table as Spark reads it.
PURCHASE_LINES_SCHEMA = T.StructType([
    T.StructField("cutoff_date", T.TimestampNTZType()),
    T.StructField("supplier_id", T.LongType()),
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("order_no", T.LongType()),
    T.StructField("category_code", T.StringType()),
    T.StructField("category_desc", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("file_no", T.LongType()),
    T.StructField("funding_source", T.StringType()),
    T.StructField("expense_code", T.LongType()),
    T.StructField("expense_desc", T.StringType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("item_type", T.StringType()),
    T.StructField("resource_type", T.StringType()),
    T.StructField("function_name", T.StringType()),
    T.StructField("goal_code", T.LongType()),
    T.StructField("program_code", T.LongType()),
    T.StructField("subprogram_code", T.LongType()),
])

MONEY = T.DecimalType(15, 2)

# The typed load target: an id, the 18 line columns with dates as yyyyMMdd integers, and the load time.
LOADED_LINES_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("cutoff_date", T.IntegerType()),
    T.StructField("supplier_id", T.LongType()),
    T.StructField("order_date", T.IntegerType()),
    T.StructField("order_no", T.LongType()),
    T.StructField("category_code", T.StringType()),
    T.StructField("category_desc", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("file_no", T.IntegerType()),
    T.StructField("funding_source", T.StringType()),
    T.StructField("expense_code", T.IntegerType()),
    T.StructField("expense_desc", T.StringType()),
    T.StructField("quantity", MONEY),
    T.StructField("item_type", T.StringType()),
    T.StructField("resource_type", T.StringType()),
    T.StructField("function_name", T.StringType()),
    T.StructField("goal_code", T.IntegerType()),
    T.StructField("program_code", T.IntegerType()),
    T.StructField("subprogram_code", T.IntegerType()),
    T.StructField("created_at", T.TimestampNTZType()),
])
LOADED_COLUMNS = [f.name for f in LOADED_LINES_SCHEMA.fields]

# Load-target columns by kind, used to type the text cells of an extract record.
REQUIRED_COLUMNS = ["cutoff_date", "supplier_id", "order_date", "order_no"]
INT_COLUMNS = ["cutoff_date", "order_date", "file_no", "expense_code", "goal_code", "program_code", "subprogram_code"]
BIGINT_COLUMNS = ["supplier_id", "order_no"]
INTEGER_COLUMNS = [c for c in LINE_COLUMNS if c in INT_COLUMNS or c in BIGINT_COLUMNS]
DECIMAL_COLUMNS = ["amount", "quantity"]
TEXT_COLUMNS = ["category_code", "category_desc", "funding_source", "expense_desc", "item_type", "resource_type",
                "function_name"]
SHORT_TEXT_LIMITS = {"category_code": 50, "funding_source": 100, "item_type": 100, "resource_type": 100,
                     "function_name": 100}

# Raw extract lines and text files, one row per physical line.
CSV_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])
TEXT_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

# Extract headers as the source system writes them, and the snake_case names the loader uses, in column order.
EXTRACT_HEADER = {
    "FechaCorte": "fecha_corte",
    "NumeroRuc": "numero_ruc",
    "FechaOrden": "fecha_orden",
    "NumeroOrden": "numero_orden",
    "CodigoGenerico": "codigo_generico",
    "DescripcionGenerico": "descripcion_generico",
    "Importe": "importe",
    "ExpedienteSiaf": "expediente_siaf",
    "FuenteFinanciamiento": "fuente_financiamiento",
    "EspecificoGasto": "especifico_gasto",
    "DescripcionEspecificoGasto": "descripcion_especifico_gasto",
    "Cantidad": "cantidad",
    "TipoBien": "tipo_bien",
    "TipoRecurso": "tipo_recurso",
    "FuncionPrograma": "funcion_programa",
    "MetaSiaf": "meta_siaf",
    "Programa": "programa",
    "Subprograma": "subprograma",
}
EXTRACT_HEADER_NAMES = list(EXTRACT_HEADER)
