"""Secrets in texts, found through an inverted index of trigrams.

From each rule's pattern follows which trigrams a match must have: sets of them, one of which a text needs in full. The index
lists the texts of each such trigram. Only texts that meet a rule's sets are searched with its pattern. A rule whose matches
need no trigram searches all texts.
"""

from __future__ import annotations

import re._constants as op
import re._parser as parser
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.llm.spans import NO_SPANS, listed, spans
from procurelens.llm.storage import id_and_text, saved
from procurelens.sources.tables import read_table

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Patterns by kind, in the order in which spans at the same place are listed; Java and Python read them alike.
RULES = {
    "assign": ASSIGN,
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "repository": r"gh[opsu]_[A-Za-z0-9]{36,}",
    "chat": r"xox[abps]-[A-Za-z0-9-]{10,}",
    "maps": r"AIza[A-Za-z0-9_-]{35,}",
    "web": r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+",
    "private": r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----",
    "address": r"://[^\s:/@]++:[^\s:/@]++@",
}
#: Most ways to write a pattern's fixed parts that are told apart.
MOST_FORMS = 64
GAP = "\0"


def _forms(pattern) -> list[str]:
    """The ways to write a parsed pattern in small letters, with a gap for what is not fixed."""
    out = [""]
    for kind, value in pattern:
        if kind is op.LITERAL:
            found = [chr(value).lower()]
        elif kind is op.IN and len(value) <= 4 and all(k is op.LITERAL for k, _ in value):
            found = [chr(c).lower() for _, c in value]
        elif kind is op.BRANCH:
            found = [form for branch in value[1] for form in _forms(branch)]
        elif kind is op.SUBPATTERN:
            found = _forms(value[-1])
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT):
            least, most, inner = value
            once = _forms(inner)
            found = ["", *once] if (least, most) == (0, 1) else [GAP + x + GAP for x in once] if least else [GAP]
        else:
            found = [""] if kind in (op.AT, op.ASSERT, op.ASSERT_NOT) else [GAP]
        longer = list(dict.fromkeys(a + b for a, b in product(out, found)))
        out = longer if len(longer) <= MOST_FORMS else list(dict.fromkeys(a.rstrip(GAP) + GAP for a in out))
    return out


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of trigrams, in small letters, one of which is in every match in full; none if a match may do without any."""
    sets = {frozenset(part[i : i + 3] for part in form.split(GAP) for i in range(len(part) - 2)) for form in _forms(parser.parse(pattern))}
    return [] if frozenset() in sets else sorted((s for s in sets if not any(other < s for other in sets)), key=sorted)


def trigram_index(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """``(trigram, doc_id, text_hash)``: the texts that each of ``trigrams`` is in, whatever the case of its letters."""
    small = texts.select("doc_id", "text_hash", F.lower("text").alias("small"))
    found = F.array_compact(F.array(*(F.when(F.contains("small", F.lit(t)), F.lit(t)) for t in trigrams)))
    return small.select(F.explode(found).alias("trigram"), "doc_id", "text_hash")


def candidates(index: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """``(doc_id, text_hash, rules)``: the rules one of whose sets a text meets, by intersecting what the index lists."""
    present = index.groupBy("doc_id", "text_hash").agg(F.collect_set("trigram").alias("found"))  # as many as there are trigrams at most
    met = [
        F.when(F.greatest(*(F.size(F.array_intersect("found", F.array(*map(F.lit, sorted(s))))) == len(s) for s in sets), F.lit(False)), F.lit(rule))
        for rule, sets in queries.items()
    ]
    return present.select("doc_id", "text_hash", F.array_compact(F.array(*met)).alias("rules")).filter(F.size("rules") > 0)


def find_secrets(docs: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """``doc_id`` and, for each rule, an array of its spans in the text (start, end, match), per row of ``docs``.

    Null texts count as empty ones; null ids and repeated rows keep their rows. Other columns are not read. Of the matches of
    ``ASSIGN``, those with a value of under six characters are dropped.
    """
    rules = rules or RULES
    texts = id_and_text(docs).withColumn("text_hash", F.xxhash64("text"))
    queries = {rule: sets for rule, pattern in rules.items() if (sets := trigram_query(pattern))}
    if queries:
        index = saved(trigram_index(texts, sorted({t for sets in queries.values() for s in sets for t in s})), "trigram_index")
        found = candidates(index, queries).withColumnsRenamed({"doc_id": "found_id", "text_hash": "found_hash"})
        same = (F.col("text_hash") == F.col("found_hash")) & F.col("doc_id").eqNullSafe(F.col("found_id"))
        texts = texts.join(found, same, "left")

    def of(rule: str) -> Column:
        keep = (lambda m: F.length(F.regexp_extract(m, ASSIGN, 1)) >= 6) if rules[rule] == ASSIGN else None
        matches = spans(F.col("text"), rules[rule], keep)
        wanted = F.array_contains("rules", rule) if rule in queries else F.lit(True)
        return F.when(wanted, matches).otherwise(F.array().cast(NO_SPANS)).alias(rule)

    return texts.select("doc_id", *map(of, rules))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the three general kinds, and the places of all."""
    found = find_secrets(read_table(spark, folder, "documents"))
    general = {kind: F.col(kind) for kind in ("assign", "access", "hex")}
    return found.select(
        "doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in general),
        F.sha2(listed(general), 256).alias("base_sha256"), listed({kind: F.col(kind) for kind in RULES}).alias("spans"))
