"""Secrets in texts, told apart by who else has them.

Candidates are found in every text by pattern. Their values are then counted
over the corpus, by distinct repositories and owners: a value that many owners
publish is an example that people copy, whatever stands around it; one that few
have, and that looks random, is probably live. Copies of a whole text count once,
as they say nothing about who uses the value. Everything is a built-in Spark
expression.

A span is ``kind:start:end``, in characters, end exclusive. Kinds:
``assign`` a name such as ``password`` or ``api_key`` with a value,
``access`` an access key id, ``hex`` a long hexadecimal string, and
``live`` a candidate's value that few owners have and that looks random.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import stored

#: kind: (pattern, group that holds the value, characters it must have)
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
KINDS = [*PATTERNS, "live"]
#: From so many owners on, a value is an example. A secret that leaked into a few places stays below.
EXAMPLE_OWNERS = 10
#: The letter pairs that make up most of written words.
WORD_PAIRS = (
    "th he in er an re on at en nd ti es or te of ed is it al ar st to nt ng se ha as ou io le ve co me de hi ri ro ic ne ea ra ce li ch ll be ma si om ur "
    "ca el ta la ns di fo ho pe ec pr no ct us ac ot il tr ly nc et ut ss so rs un lo wa ge ie wh ee wi em ad ol rt po we na ul ni ts mo ow pa im mi ai sh "
    "ir su id os iv ia am fi ci vi pl ig tu ev ld ry mp fe bl ab gh ty op wo sa qu"
).split()
_BLOCK = 256


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda total, x: total + x)


def _ends(steps: Column) -> Column:
    """Running totals of ``steps``. Sums of whole blocks keep this cheap for long arrays."""

    def totals(steps: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(steps) / _BLOCK).cast("int")), lambda b: _sum(F.slice(steps, b * _BLOCK + 1, F.lit(_BLOCK))))
        sums = F.aggregate(blocks, F.array(F.lit(0)), lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x)))

        def end(sums: Column, i: Column) -> Column:
            block = F.floor(i / _BLOCK).cast("int")
            return F.get(sums, block) + _sum(F.slice(steps, block * _BLOCK + 1, i % _BLOCK + 1))

        return _let(sums, lambda sums: F.transform(steps, lambda _, i: end(sums, i)))

    return _let(steps, totals)


def _matches(text: Column, kind: str) -> Column:
    """Spans of one kind: the leftmost matches that do not overlap, without those whose value is too short."""
    pattern, group, least = PATTERNS[kind]
    found = _let(F.split(text, pattern), lambda gaps: F.arrays_zip(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
        F.transform(gaps, F.length).alias("gap"),
    ))

    def placed(found: Column) -> Column:
        found = F.filter(found, lambda x: x["match"].isNotNull())  # the text behind the last match has none
        ends = _ends(F.transform(found, lambda x: x["gap"] + F.length(x["match"])))
        return F.transform(F.arrays_zip(found.alias("found"), ends.alias("end")), lambda x: F.struct(
            (x["end"] - F.length(x["found"]["match"])).alias("start"), F.lit(KINDS.index(kind)).alias("kind"), x["end"].alias("end"), x["found"]["value"].alias("value"),
        ))

    spans = F.filter(_let(found, placed), lambda x: F.length(x["value"]) >= least)
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>"))


def _looks_random(value: Column, kind: Column) -> Column:
    """Whether a value looks drawn or made up rather than written as a word or placeholder.

    An access key id always does, other values do with both a digit and a
    letter. An assigned value also does if half of its pairs of characters, or
    16 of a long one's, are distinct and rare in words.
    """
    rare = F.regexp_extract_all(F.lower(value), F.lit(f"(?=([a-z0-9]{{2}}))(?!{'|'.join(WORD_PAIRS)})."), F.lit(1))
    unlike_words = F.size(F.array_distinct(rare)) * 2 >= F.least(F.length(value) - 1, F.lit(32))
    mixed = value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    return (kind == KINDS.index("access")) | mixed | ((kind == KINDS.index("assign")) & unlike_words)


def _listed(spans: Column) -> Column:
    """Spans as text, by start and then kind."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")


def value_spread(candidates: DataFrame) -> DataFrame:
    """(value_hash, owners, repositories): how many publish each value of (value_hash, text_hash, repository, owner).

    The same text in several places is a copy and counts for the first of them only.
    """
    origins = candidates.groupBy("value_hash", "text_hash").agg(F.min(F.struct("owner", "repository")).alias("origin"))
    places = origins.groupBy("value_hash", "origin").agg(F.lit(1).alias("place"))
    owners = places.groupBy("value_hash", "origin.owner").agg(F.count("*").alias("repositories"))
    return owners.groupBy("value_hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))


def _scan(docs: DataFrame, repository: Column | None, owner: Column | None) -> tuple[DataFrame, DataFrame]:
    """The candidates of every row, and the live ones by id and text: rows with the same both share them."""
    repository = F.col("source") if repository is None else repository
    owner = F.substring_index(repository, "/", 1) if owner is None else owner
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), repository.alias("repository"), owner.alias("owner"), F.concat(*(_matches(text, kind) for kind in PATTERNS)).alias("spans"))
    rows = stored(rows, "secret-candidates")
    value = F.col("span.value")
    candidates = rows.select("doc_id", "text_hash", "repository", "owner", F.explode("spans").alias("span")).withColumn("value_hash", F.sha2(value, 256))
    own = value_spread(candidates).where(F.col("owners") < EXAMPLE_OWNERS)
    span = F.struct((F.col("span.end") - F.length(value)).alias("start"), F.lit(KINDS.index("live")).alias("kind"), F.col("span.end").alias("end"), value.alias("value"), F.col("repositories"))
    live = candidates.where(_looks_random(value, F.col("span.kind"))).join(own, "value_hash").groupBy("doc_id", "text_hash").agg(F.collect_set(span).alias("live"))
    return rows, live.withColumnsRenamed({"doc_id": "live_id", "text_hash": "live_hash"})


def _same_text() -> Column:
    return F.col("doc_id").eqNullSafe(F.col("live_id")) & (F.col("text_hash") == F.col("live_hash"))


def find_secrets(docs: DataFrame, repository: Column | None = None, owner: Column | None = None) -> DataFrame:
    """(doc_id, spans) for every row of ``docs``; spans are structs of start, kind (its place in ``KINDS``), end, value and, for live secrets, the number of repositories that hold the value.

    ``repository`` is where a text was published, by default its ``source``;
    ``owner`` is the repository's owner, by default its name up to the first
    ``/``. A null text has no spans; null owners count as one.
    """
    rows, live = _scan(docs, repository, owner)
    base = F.transform("spans", lambda x: x.withField("repositories", F.lit(None).cast("bigint")))
    spans = F.when(F.col("live").isNull(), base).otherwise(F.concat(base, "live"))
    return rows.join(live, _same_text(), "left").select("doc_id", F.array_sort(spans).alias("spans"))


def redact_live_secrets(docs: DataFrame, repository: Column | None = None, owner: Column | None = None) -> DataFrame:
    """The rows of ``docs`` with the values of live secrets replaced by ``<secret>``, wherever in the text they stand.

    Examples that many owners use stay. ``n_chars``, where there is one,
    follows the text.
    """
    _, live = _scan(docs, repository, owner)
    values = F.array_sort(F.transform("live", lambda x: F.struct(-F.length(x["value"]), x["value"].alias("value"))))
    clean = F.when(F.col("live").isNull(), F.col("text")).otherwise(F.aggregate(values, F.col("text"), lambda text, x: F.replace(text, x["value"], F.lit("<secret>"))))
    text_hash = F.xxhash64(F.coalesce("text", F.lit("")))
    found = docs.select(F.struct("*").alias("row"), "doc_id", "text", text_hash.alias("text_hash")).join(live, _same_text(), "left")
    found = found.select("row", clean.alias("text"), F.col("live").isNotNull().alias("changed"))
    changed = {"text": F.col("text"), "n_chars": F.when(F.col("changed"), F.length("text")).otherwise(F.col("row.n_chars")).cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None}
    return found.select(*(changed[c].alias(c) if c in changed else F.col(f"row.`{c}`") for c in docs.columns))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of every document: how many of each kind, where, and how many repositories hold its most widespread live one."""
    found = find_secrets(spark.read.parquet(f"{tables}/documents.parquet"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == KINDS.index(kind))).cast("bigint").alias(f"n_{kind}")

    base = F.filter("spans", lambda x: x["kind"] < len(PATTERNS))
    return found.select("doc_id", *map(count, KINDS), F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"), F.array_max(F.transform("spans", lambda x: x["repositories"])).alias("live_repositories"))


def redact_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, without the values of live secrets."""
    return redact_live_secrets(docs)
