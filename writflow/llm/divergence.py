"""How far the sources of a language differ in the words they use.

A translate table turns a text's bytes into terms in one pass: it lowers A to Z
and blanks every other ASCII character that is no letter, so splitting at blanks
gives the terms. Each document is counted by itself, and each batch adds its
documents up before anything is shuffled.

The counts stay sparse: a row per language and term lists only the sources that
use the term. Shares are whole numbers of billionths, with one occurrence added
to every term, and all arithmetic is done in integers.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from writflow.llm.common import checkpointed, ready_for_python, small

MIN_DOCUMENTS = 3
TOP_TERMS = 200
UNIT = 1_000_000_000
# Terms held by a task before it passes its counts on.
TASK_TERMS = 300_000
# Terms of a language that are compared together.
BLOCK_TERMS = 4096
_TABLE = bytes(b if b >= 128 or chr(b) in string.ascii_lowercase else b + 32 if chr(b) in string.ascii_uppercase else 32 for b in range(256))


def terms_of(text: str) -> list[bytes]:
    """The terms of a text in order: runs of ASCII letters, in lower case, and characters beyond ASCII."""
    return text.encode("utf-8", "replace").translate(_TABLE).split()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term in each language and source."""
    uses: defaultdict[tuple[str, str], Counter] = defaultdict(Counter)
    documents: defaultdict[tuple[str, str], Counter] = defaultdict(Counter)

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), counter in uses.items():
            owners = documents[lang, source]
            yield pa.record_batch(
                [pa.array([lang] * len(counter), pa.string()), pa.array([source] * len(counter), pa.string()),
                 pa.array(counter.keys(), pa.binary()).cast(pa.string()), pa.array(counter.values(), pa.int64()),
                 pa.array([owners[term] for term in counter], pa.int64())],
                names=["lang", "source", "term", "uses", "documents"])
        uses.clear()
        documents.clear()

    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            own = Counter(terms_of(text))
            uses[lang, source].update(own)
            documents[lang, source].update(own.keys())
        if sum(map(len, uses.values())) > TASK_TERMS:
            yield from flush()
    yield from flush()


def _share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(UNIT * (count + 1) / (total + terms)), exactly: the product may exceed a long."""
    wide = F.lit(UNIT).cast("decimal(10,0)") * (count + 1).cast("decimal(19,0)")
    return F.call_function("div", wide, (total + terms).cast("decimal(20,0)")) + 1


def term_counts(documents: DataFrame, lang: str = "lang", source: str = "source", text: str = "text",
                min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Rows (lang, term, uses, sources) of terms in at least `min_documents` documents of a language.

    `sources` lists (source, uses) for the sources that have the term.
    """
    ready_for_python(documents.sparkSession)
    rows = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (lang, source, text)])
    counted = rows.mapInArrow(_count, "lang string, source string, term string, uses long, documents long")
    summed = counted.groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("documents").alias("documents"))
    return summed.groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.sum("uses").alias("uses"), F.collect_list(F.struct("source", "uses")).alias("sources")
    ).where(F.col("documents") >= min_documents).select("lang", "term", "uses", "sources")


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of squared differences over each block of terms, for each two sources of its language."""
    for batch in batches:
        for row in range(batch.num_rows):
            lang, terms, sources, totals = (batch.column(c)[row] for c in ("lang", "terms", "sources", "totals"))
            names, totals = sources.values, totals.values.to_numpy()[:, None] + terms.as_py()
            used = batch.column("block")[row].values
            at = pa.compute.index_in(used.flatten().field("source"), names).to_numpy()
            uses = np.zeros((len(names), len(used)), np.int64)
            uses[at, pa.compute.list_parent_indices(used).to_numpy()] = used.flatten().field("uses").to_numpy()
            shares = _shares(uses, totals)
            for own, name in zip(shares, names, strict=True):
                sums = ((own - shares) ** 2 // shares).sum(axis=1)
                yield pa.record_batch([pa.repeat(lang, len(names)), pa.repeat(name, len(names)), names, pa.array(sums)],
                                      names=["lang", "source", "item", "value"])


def _shares(uses: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """`_share` for arrays: long division, three digits of the quotient at a time."""
    quotient, rest = np.zeros(np.broadcast_shapes(uses.shape, totals.shape), np.int64), uses + 1
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, totals)
        quotient = quotient * 1000 + digits
    return quotient + 1


def source_divergence(documents: DataFrame, lang: str = "lang", source: str = "source", text: str = "text",
                      min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Rows (lang, source, part, item, value, rank) that compare each source with others of its language.

    Part `pair` has a row for every other source of the language; its value sums
    (p - q)^2 / q, rounded down, over all terms of the language, p being the
    source's share of a term and q the other's. Part `term` has the source's
    terms whose share exceeds that in the whole language, the `top_terms` with
    the largest such value. Null texts, languages and sources count as empty
    strings; a source without terms is compared like any other. Repeated rows
    count each time. An empty table gives no rows.
    """
    terms = checkpointed(term_counts(documents, lang, source, text, min_documents))
    used = terms.select("lang", F.explode("sources").alias("s")).groupBy("lang", "s.source").agg(F.sum("s.uses").alias("total"))
    names = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"))]).distinct()
    sizes = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("uses").alias("lang_total"))
    groups = checkpointed(names.join(used, ["lang", "source"], "left").join(sizes, "lang", "left").na.fill(0))

    listed = groups.groupBy("lang", "terms").agg(F.collect_list(F.struct("source", "total")).alias("all")).select(
        "lang", "terms", F.col("all.source").alias("sources"), F.col("all.total").alias("totals"))
    number = F.pmod(F.xxhash64("term"), F.ceil(F.col("terms") / BLOCK_TERMS))
    blocks = terms.join(small(checkpointed(sizes)), "lang").groupBy("lang", number.alias("number")).agg(F.collect_list("sources").alias("block"))
    sums = blocks.join(small(checkpointed(listed)), "lang").select("lang", "terms", "sources", "totals", "block").mapInArrow(
        _pair_sums, "lang string, source string, item string, value long")
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang")
    # Every pair of sources has a row, even in a language without terms.
    pairs = sums.unionByName(pairs.withColumn("value", F.lit(0).cast("long"))).where("source != item")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair"))

    p = _share(F.col("s.uses"), F.col("total"), F.col("terms"))
    q = _share(F.col("uses"), F.col("lang_total"), F.col("terms"))
    own = terms.select("lang", "term", "uses", F.explode("sources").alias("s")).select("*", F.col("s.source").alias("source"))
    own = own.join(small(groups), ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q"))
    typical = own.where("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) div q").alias("value"), F.lit("term").alias("part"))

    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = [rows.withColumn("rank", F.row_number().over(order)) for rows in (pairs, typical)]
    result = ranked[0].unionByName(ranked[1].where(F.col("rank") <= top_terms))
    return result.select("lang", "source", "part", "item", "value", "rank")
