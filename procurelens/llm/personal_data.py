"""Personal data in texts: exact formats, and further spans by weak supervision.

E-mail and IP addresses, payment cards and phone numbers are found by their formats. Looser candidates, number groups and
capitalised words, are judged by labelers: format patterns, word lists, and the words before the candidate. Each votes for,
against or not at all. Expectation-maximisation estimates from their agreement how reliable each is. A logistic classifier
for each kind learns from the resulting probabilities, and decides by the votes, the candidate's length and the word before
it.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import exp, log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.llm.spans import NO_SPANS, listed, spans
from procurelens.llm.storage import id_and_text, saved
from procurelens.sources.tables import read_table

# Possessive repeats and the look behind each start keep long runs of digits or letters from being searched again and again;
# the matches stay the same.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){11,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

TITLES = "Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Sr|Sra|Señor|Señora|Don|Doña|Monsieur|Madame|Mme|Mlle"
#: Given names, words that come before personal data, and words that come before other numbers, in four languages.
GIVEN_NAMES = "Anna|Carlos|Claire|David|Elena|Emma|Hans|James|Jean|John|José|Juan|Klaus|Laura|Lucía|Maria|María|Marie|Martin|Michael|Paul|Peter|Pierre|Sarah|Sofia|Thomas"
PERSONAL_WORDS = "phone|telephone|tel|call|fax|mobile|contact|ssn|passport|born|telefon|handy|ruf|geboren|teléfono|móvil|llame|dni|nacido|téléphone|portable|appelez|né|née"
OTHER_WORDS = "page|pages|version|chapter|section|figure|invoice|order|isbn|year|seite|kapitel|jahr|rechnung|página|capítulo|año|factura|chapitre|facture|année"
#: Capitalised words of places, organisations and headings.
NO_NAMES = "Street|Road|Avenue|City|University|Institute|School|Company|Bank|License|Public|General|Version|Chapter|North|South|East|West|New|The|This|Straße|Stadt|Universität|Calle|Ciudad|Universidad|Rue|Ville|Université"
#: A title or a given name with the capitalised words after it, or two capitalised words that no title or given name parts.
_WORD = r"\p{Lu}\p{L}*+"
NAME = (rf"(?=\p{{Lu}})(?<!\p{{L}})(?:(?:{TITLES})\.?(?: {_WORD}){{1,3}}+|(?:{GIVEN_NAMES})(?: {_WORD}){{1,3}}+"
        rf"|{_WORD} (?!(?:{TITLES}|{GIVEN_NAMES})(?!\p{{L}})){_WORD})")
NUMBER = r"(?<![\p{L}0-9.,+-])\(?[0-9]{2,5}\)?(?:[ /-][0-9]{2,5}){1,5}+(?![\p{L}0-9])"
CANDIDATES = "array<struct<start:bigint,end:bigint,match:string,before:string>>"
#: Characters before a candidate in which the words are looked for.
WORDS_BEFORE = 40
#: Groups of lengths, and of words before a candidate, that the classifier tells apart.
LENGTHS, WORDS = 8, 32


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(match: Column) -> Column:
    """Whether the digits of ``match`` pass the checksum of payment cards: every second one from the right is doubled."""
    backwards = F.split(F.reverse(digits(match)), "")
    values = F.transform(F.filter(backwards, lambda x: x != ""), lambda x, i: x.cast("int") * (1 + i % 2))
    return F.aggregate(values, F.lit(0), lambda total, x: total + x - F.when(x > 9, 9).otherwise(0)) % 10 == 0


def exact_spans(text: Column) -> dict[str, Column]:
    """Spans by their formats: kind to an array of (start, end, match). Matches that fail a check are dropped, not retried."""
    none = F.array().cast(NO_SPANS)
    return {
        "email": F.when(F.contains(text, F.lit("@")), spans(text, EMAIL)).otherwise(none),
        "ip": spans(text, IP, lambda m: m.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}\z")),
        "card": spans(text, CARD, lambda m: F.length(digits(m)).between(12, 19) & passes_luhn(m)),
        "phone": F.when(F.contains(text, F.lit("+")), spans(text, PHONE, lambda m: F.length(digits(m)).between(9, 15))).otherwise(none),
    }


def votes(kind: str, match: Column, before: Column) -> list[Column]:
    """What each labeler of a kind says of a candidate: 1 personal data, -1 not, 0 nothing."""

    def vote(yes: Column, no: Column) -> Column:
        return F.when(yes, 1).when(no, -1).otherwise(0)

    def has(text: Column, words: str, flags: str = "") -> Column:
        return text.rlike(rf"{flags}(?<!\p{{L}})(?:{words})(?!\p{{L}})")

    words_before = vote(has(before, PERSONAL_WORDS, "(?i)"), has(before, OTHER_WORDS, "(?i)"))
    if kind == "name":
        return [
            vote(match.rlike(rf"^(?:{TITLES})(?!\p{{L}})"), before.rlike(r"(?:^|[.!?:\n])\s*\z") & ~has(match, GIVEN_NAMES)),
            vote(has(match, GIVEN_NAMES) & ~has(match, NO_NAMES), has(match, NO_NAMES) | match.rlike(r"^(\p{L}+) \1\z")),
            words_before,
        ]
    n = F.length(digits(match))
    return [
        vote(match.rlike(r"^\(?[0-9]{3}\)?[ -][0-9]{2,4}[ -][0-9]{4}\z"), match.rlike(r"^(?:1[89]|20)[0-9]{2}[ /-]|[/-](?:19|20)[0-9]{2}\z")),
        vote(n.between(9, 13), n.between(1, 7)),
        words_before,
    ]


def reliabilities(patterns: dict[tuple[int, ...], int], rounds: int = 100) -> tuple[list[float], dict[tuple[int, ...], float]]:
    """How often each labeler is right when it votes, and the probability that candidates with each pattern are personal data.

    Expectation-maximisation over labelers that err independently; one that doesn't vote says nothing. It starts from labelers
    that are all right in 7 of 10 votes, which is what ten votes beforehand would show. There is one pattern per combination of
    votes, so the input is small at any size of the corpus.
    """
    right, share, belief = [0.7] * len(next(iter(patterns))), 0.5, {}
    voted = {p: n for p, n in patterns.items() if any(p)}
    for _ in range(rounds):
        odds = [log(r / (1 - r)) for r in right]
        belief = {p: 1 / (1 + exp(-log(share / (1 - share)) - sum(v * o for v, o in zip(p, odds)))) for p in patterns}
        for i in range(len(right)):
            agreed = sum(n * (belief[p] if p[i] > 0 else 1 - belief[p]) for p, n in voted.items() if p[i])
            right[i] = (agreed + 7) / (sum(n for p, n in voted.items() if p[i]) + 10)
        share = (sum(n * belief[p] for p, n in voted.items()) + 1) / (sum(voted.values()) + 2)
    return right, belief


def candidates(text: Column) -> dict[str, Column]:
    """Spans that the labelers judge: kind to an array of (start, end, match, before), with the characters before each."""

    def found(pattern: str) -> Column:
        matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        parts = F.arrays_zip(spans(text, pattern).alias("span"), F.split(text, pattern, -1).alias("gap"), F.concat(F.array(F.lit("")), matches).alias("last"))
        with_words = F.transform(F.filter(parts, lambda x: x["span"].isNotNull()), lambda x: F.struct(
            x["span"]["start"].alias("start"), x["span"]["end"].alias("end"), x["span"]["match"].alias("match"),
            F.right(F.concat(x["last"], x["gap"]), F.lit(WORDS_BEFORE)).alias("before")))
        return F.when(F.regexp_like(text, F.lit(pattern)), with_words).otherwise(F.array().cast(CANDIDATES))

    return {"name": found(NAME), "number": found(NUMBER)}


def features(cast: Sequence[Column], match: Column, before: Column) -> list[Column]:
    """What the classifier sees of a candidate: the place of each true feature among all.

    Each vote for or against is one, and so are the group of its length and that of the word before it.
    """
    length = F.least(F.floor(F.length(match) / 4), F.lit(LENGTHS - 1))
    word = F.pmod(F.xxhash64(F.lower(F.regexp_extract(before, r"(\p{L}+)\P{L}*\z", 1))), F.lit(WORDS))
    given = [F.when(v == 1, 2 * i).when(v == -1, 2 * i + 1).otherwise(-1) for i, v in enumerate(cast)]
    return [x.cast("int") for x in (*given, 2 * len(cast) + length, 2 * len(cast) + LENGTHS + word)]


#: For each kind a constant and the weight of every feature.
Classifier = dict[str, tuple[float, list[float]]]


def fit(seen: DataFrame, n_votes: int) -> tuple[float, list[float]] | None:
    """A classifier from candidates counted by ``votes`` and ``features``: ``seen`` has these and ``count``. None without candidates."""
    patterns = {tuple(r["votes"]): r["n"] for r in seen.groupBy("votes").agg(F.sum("count").alias("n")).collect()}
    if not patterns:
        return None
    beliefs = seen.sparkSession.createDataFrame([(list(p), b) for p, b in reliabilities(patterns)[1].items()], "votes array<int>, belief double")
    places = F.sequence(F.lit(0), F.lit(2 * n_votes + LENGTHS + WORDS - 1))
    vector = array_to_vector(F.transform(places, lambda i: F.array_contains("features", i).cast("double")))
    both = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("belief").alias("part")), F.struct(F.lit(0.0).alias("label"), (1 - F.col("belief")).alias("part"))))
    rows = seen.join(F.broadcast(beliefs), "votes").select(vector.alias("features"), "count", both.alias("side"))
    rows = rows.select("features", "side.label", (F.col("count") * F.col("side.part")).alias("weight"))
    fitted = LogisticRegression(weightCol="weight", regParam=0.001, maxIter=30).fit(rows.coalesce(1))
    return fitted.intercept, fitted.coefficients.toArray().tolist()


def train(docs: DataFrame) -> Classifier:
    """A span classifier for each kind that has candidates in ``docs``.

    It learns from all of them, counted by what labelers and classifier see, so the counts have a bounded number of rows.
    """

    def tagged(kind: str, found: Column) -> Column:
        return F.transform(found, lambda x: F.struct(F.lit(kind).alias("kind"), x["match"].alias("match"), x["before"].alias("before")))

    found = [tagged(kind, every) for kind, every in candidates(F.col("text")).items()]
    every = id_and_text(docs).select(F.explode(F.concat(*found)).alias("span")).select("span.*")
    cast = {kind: votes(kind, F.col("match"), F.col("before")) for kind in ("name", "number")}
    of_name = F.col("kind") == "name"
    seen = every.select(
        "kind", F.when(of_name, F.array(*cast["name"])).otherwise(F.array(*cast["number"])).alias("votes"), "match", "before")
    seen = seen.select("kind", "votes", F.array(*features([F.col("votes")[i] for i in range(3)], F.col("match"), F.col("before"))).alias("features"))
    seen = saved(seen.groupBy("kind", "votes", "features").count(), "candidate_votes")
    fitted = {kind: fit(seen.filter(F.col("kind") == kind), len(cast[kind])) for kind in cast}
    return {kind: weights for kind, weights in fitted.items() if weights}


def find_personal_data(docs: DataFrame, classifier: Classifier | None = None) -> DataFrame:
    """``doc_id`` and arrays of spans (start, end, match) per row of ``docs``: email, ip, card, phone, name and number.

    The first four are exact. ``name`` and ``number`` hold the candidates that the classifier takes for personal data, that
    have a vote for it and touch no exact span; without a classifier they are empty. Null texts count as empty ones; repeated
    rows are rows of their own; other columns are not read.
    """
    exact = exact_spans(F.col("text"))
    found = id_and_text(docs).select("doc_id", "text", *(spans_of.alias(kind) for kind, spans_of in exact.items()))

    def judged(kind: str, every: Column) -> Column:
        if kind not in (classifier or {}):
            return F.array().cast(NO_SPANS)
        constant, weights = classifier[kind]

        def personal(span: Column) -> Column:
            cast, total = votes(kind, span["match"], span["before"]), F.lit(constant)
            for place in features(cast, span["match"], span["before"]):
                total = total + F.coalesce(F.get(F.lit(weights), place), F.lit(0.0))
            free = ~F.exists(F.concat(*exact), lambda x: (x["start"] < span["end"]) & (span["start"] < x["end"]))
            return (F.greatest(*cast) == 1) & (total > 0) & free

        return F.transform(F.filter(every, personal), lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["match"].alias("match")))

    return found.select("doc_id", *exact, *(judged(kind, every).alias(kind) for kind, every in candidates(F.col("text")).items()))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the exact kinds, and the places of all."""
    docs = read_table(spark, folder, "documents")
    found, exact = find_personal_data(docs, train(docs)), {kind: F.col(kind) for kind in ("email", "ip", "card", "phone")}
    return found.select(
        "doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in exact),
        F.sha2(listed(exact), 256).alias("base_sha256"), listed(exact | {k: F.col(k) for k in ("name", "number")}).alias("spans"))
