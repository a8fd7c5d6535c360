"""How far the sources of each language are from one another, and by which terms.

The counts of a language form a matrix of its sources by its kept terms. It is cut into blocks, and
each pair of blocks of sources over one block of terms becomes a quadtree: every level says which
quadrants hold any count. Two sources are compared by descending both rows of the tree at once. Where
both quadrants are empty, every term has the two sources' smallest shares, so the terms are only counted
and priced together; elsewhere the descent ends in single terms, which are priced one by one.

Shares are whole billionths, 1 + floor(10**9 * (count + 1) / (all + terms)), and a term adds
floor((p - q)**2 / q) to the divergence of p from q, so all results are exact.

Defined cases: null texts, languages and sources are empty ones; repeated documents count as often as
they occur; a source without terms has the smallest share of every term; a language that keeps no term
has divergences of 0; other columns are ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlake.llm.storage import saved
from freightlake.llm.words import text_groups

# Bytes of terms with A-Z lower-cased; 0 for all others, which stand between terms.
_TERM_BYTES = np.arange(256, dtype=np.uint8)
_TERM_BYTES[:128] = [ord(chr(b).lower()) if chr(b).isalpha() else 0 for b in range(128)]
BATCH_BYTES = 24 << 20
ROWS, COLUMNS = 32, 2048
UNIT = 1_000_000_000


def split_terms(texts: pa.StringArray) -> tuple[pa.BinaryArray, np.ndarray]:
    """All terms of several texts, and the number of each one's text."""
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[ends[0]:ends[-1]]
    begins = ends[:-1] - ends[0]
    folded = _TERM_BYTES[raw]
    solid = folded != 0
    starts = solid.copy()
    starts[1:] &= ~solid[:-1]
    cuts = begins[begins < len(raw)]
    starts[cuts] = solid[cuts]  # a text's first term doesn't go on from the text before it
    number = np.searchsorted(begins, np.flatnonzero(starts), side="right") - 1
    data, offsets = folded[solid], np.flatnonzero(starts[solid])
    offsets = np.append(offsets, len(data)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(number), [None, pa.py_buffer(offsets), pa.py_buffer(data)]), number


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source; a row without a term for each source."""
    for batch in batches:
        for part in text_groups(batch, "text", BATCH_BYTES):
            names = pa.table([part.column("lang"), part.column("source")], ["lang", "source"])
            groups = names.group_by(["lang", "source"], use_threads=False).aggregate([])
            own = {key: i for i, key in enumerate(zip(*(c.to_pylist() for c in groups.columns), strict=True))}
            group = np.array([own[key] for key in zip(*(c.to_pylist() for c in names.columns), strict=True)])
            terms, number = split_terms(part.column("text"))
            terms = terms.dictionary_encode()
            by_text = pa.table({"text": number, "term": terms.indices}).group_by(["text", "term"], use_threads=False).aggregate([([], "count_all")])
            found = pa.table({"group": group[by_text["text"].to_numpy()], "term": by_text["term"], "times": by_text["count_all"]}).group_by(
                ["group", "term"], use_threads=False).aggregate([("times", "sum"), ([], "count_all")])
            yield from pa.table({
                "lang": groups["lang"].take(found["group"]), "source": groups["source"].take(found["group"]),
                "term": terms.dictionary.cast(pa.string()).take(found["term"]), "times": found["times_sum"], "documents": found["count_all"],
            }).to_batches(max_chunksize=100_000)
            none = pa.nulls(len(groups), pa.string()), *[pa.array([0] * len(groups), pa.int64())] * 2
            yield pa.RecordBatch.from_arrays([*(c.combine_chunks() for c in groups.columns), *none], ["lang", "source", "term", "times", "documents"])


def term_matrix(documents: DataFrame, least_documents: int = 3) -> DataFrame:
    """Occurrences of the kept terms: lang, source, term, times, lang_times and first.

    A term is kept if ``least_documents`` documents of the language have it; ``first`` marks one of
    its rows. Each source also has a row with a null term. Occurrences are added up within the tasks
    before they are shuffled, once, by language and term.
    """
    columns = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]
    found = documents.select(*columns, F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        _count_terms, "lang string, source string, term string, times long, documents long")
    counts = found.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("times").alias("times"), F.sum("documents").alias("documents"))
    term = Window.partitionBy("lang", "term")
    return (
        counts.withColumn("lang_times", F.sum("times").over(term)).withColumn("documents", F.sum("documents").over(term))
        .withColumn("first", (F.row_number().over(term.orderBy("source")) == 1) & F.col("term").isNotNull())
        .where((F.col("documents") >= least_documents) | F.col("term").isNull()).drop("documents")
    )


def _share(times: str, total: str) -> Column:
    """Smoothed share in billionths, rounded down, and one more; 1 where there is nothing to share."""
    parts = f"(cast({UNIT} as decimal(10,0)) * cast({times} + 1 as decimal(20,0))) div cast({total} as decimal(20,0))"
    return F.expr(f"1 + if({total} > 0, {parts}, 0)")


def quadtree(filled: np.ndarray) -> list[np.ndarray]:
    """From single cells up to one quadrant: whether each quadrant of a matrix has a filled cell."""
    levels = [filled]
    while max(levels[-1].shape) > 1:
        last = levels[-1]
        last = np.pad(last, [(0, n % 2) for n in last.shape])
        levels.append(last[::2, ::2] | last[1::2, ::2] | last[::2, 1::2] | last[1::2, 1::2])
    return levels


def joint_divergences(shares: np.ndarray, smallest: np.ndarray, filled: np.ndarray, left: int, right: int, more: int = 0) -> np.ndarray:
    """Divergence of each row from each other over the columns of a matrix, for rows before ``left`` and from ``right`` on.

    ``filled`` tells which shares come from a count; all others of a row are its ``smallest``, as in
    ``more`` columns that the matrix leaves out because they are empty.
    """
    rows, columns = filled.shape
    values = np.zeros((rows, rows), dtype=np.int64)
    unseen = np.square(smallest[:, None] - smallest) // smallest
    if not columns:
        return values + more * unseen
    levels = quadtree(filled)
    a = b = c = np.zeros(1, dtype=np.int32)
    empty = np.zeros((1, 1), dtype=np.int64)  # columns where both rows are empty
    halves = np.arange(8, dtype=np.int32)
    for level in range(len(levels) - 1, -1, -1):
        some = levels[level][a, c] | levels[level][b, c]
        none, size = ~some, 1 << level
        np.add.at(empty, (a[none], b[none]), np.minimum(size, columns - c[none].astype(np.int64) * size))
        a, b, c = a[some], b[some], c[some]
        if level:
            size, below = size >> 1, levels[level - 1].shape
            empty = empty.repeat(2, axis=0).repeat(2, axis=1)[:below[0], :below[0]]
            a, b, c = ((2 * x[:, None] + (halves >> place & 1)).ravel() for place, x in enumerate((a, b, c)))
            wanted = (a <= b) & (b < below[0]) & (c < below[1]) & (a * size < left) & ((b + 1) * size > right)
            a, b, c = a[wanted], b[wanted], c[wanted]
    p, q = shares[a, c], shares[b, c]
    apart = np.square(p - q)
    np.add.at(values, (a, b), apart // q)
    np.add.at(values, (b, a), apart // p)
    empty = np.triu(empty, 1)
    return values + (empty + empty.T + more) * unseen


def _compare_block(cells: pa.Table, sources: pa.Table) -> pa.Table:
    """Divergences between two blocks of sources over one block of terms."""
    first, second = sources["i"][0].as_py(), sources["j"][0].as_py()
    order = np.argsort(sources["row"].to_numpy())
    number, smallest = sources["row"].to_numpy()[order], sources["smallest"].to_numpy()[order]
    terms = cells["term"].combine_chunks().dictionary_encode()
    row, column, width = np.searchsorted(number, cells["row"].to_numpy()), terms.indices.to_numpy(), len(terms.dictionary)
    shares, filled = np.repeat(smallest[:, None], width, axis=1), np.zeros((len(number), width), dtype=bool)
    shares[row, column], filled[row, column] = cells["share"].to_numpy(), True
    own = sources["own"].to_numpy()
    left, right = int((own == first).sum()), int((own != second).sum())
    values = joint_divergences(shares, smallest, filled, left, right, sources["width"][0].as_py() - width)
    a, b = (x.ravel() for x in np.indices(values.shape))
    wanted = (a != b) if first == second else (a < left) != (b < left)
    return pa.table({"lang": pa.array([sources["lang"][0].as_py()] * int(wanted.sum()), pa.string()),
                     "a": number[a[wanted]], "b": number[b[wanted]], "value": values.ravel()[wanted]})


def audit_sources(documents: DataFrame, least_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """Divergences of the sources of each language: lang, source, part, item, value, rank.

    Part ``pair`` has a row for each other source of the language. Part ``term`` has the terms that the
    source uses more than the language does, up to rank ``top_terms``. Only terms in at least
    ``least_documents`` documents of the language count.
    """
    matrix = saved(term_matrix(documents, least_documents), "term-matrix")
    totals = matrix.groupBy("lang", "source").agg(F.sum("times").alias("total"), F.count_if("first").alias("firsts"))
    whole = Window.partitionBy("lang")
    sources = saved(
        totals.withColumn("terms", F.sum("firsts").over(whole))
        .withColumn("lang_total", F.sum("total").over(whole) + F.col("terms")).withColumn("total", F.col("total") + F.col("terms"))
        .withColumn("row", (F.row_number().over(whole.orderBy("source")) - 1).cast("long"))
        .withColumn("last", F.floor((F.count("*").over(whole) - 1) / ROWS))
        .withColumn("blocks", F.greatest(F.lit(1), F.ceil(F.col("terms") / COLUMNS)).cast("int"))
        .withColumn("smallest", _share("0", "total")).drop("firsts", "terms"), "term-matrix-rows")
    cells = (
        matrix.where("term is not null").join(sources, ["lang", "source"]).withColumn("share", _share("times", "total"))
        .withColumn("block", F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int"))
    )
    return _pairs(cells, sources).unionByName(_terms(cells, top_terms))


def _pairs(cells: DataFrame, sources: DataFrame) -> DataFrame:
    """Divergence of each source from each other of its language over all kept terms."""
    own = F.floor(F.col("row") / ROWS)
    partner = F.explode(F.sequence(F.lit(0).cast("long"), F.col("last"))).alias("partner")
    ends = F.least(own, "partner").alias("i"), F.greatest(own, "partner").alias("j")
    keys = ["lang", "block", "i", "j"]
    widths = cells.where("first").groupBy("lang", "block").agg(F.count("*").alias("width"))
    every = sources.select(*[F.col(c).alias(c) for c in ("lang", "row", "smallest", "last")],  # columns of their own, as the cells have them too
                           F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    rows = every.join(widths, ["lang", "block"], "left").select(
        "lang", "block", "row", "smallest", F.coalesce("width", F.lit(0)).alias("width"), partner).select(
        "lang", "block", *ends, own.alias("own"), "row", "smallest", "width")
    shares = cells.select("lang", "block", "row", "term", "share", partner).select("lang", "block", *ends, "row", "term", "share")
    found = shares.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(_compare_block, "lang string, a long, b long, value long")
    names = sources.select("lang", "source", "row")
    named = found.groupBy("lang", "a", "b").agg(F.sum("value").alias("value")).join(names.withColumnRenamed("row", "a"), ["lang", "a"]).join(
        names.select("lang", F.col("source").alias("item"), F.col("row").alias("b")), ["lang", "b"])
    return named.select("lang", "source", F.lit("pair").alias("part"), "item", "value", _rank())


def _terms(cells: DataFrame, top: int) -> DataFrame:
    """The terms with the greatest divergence of each source from its whole language."""
    apart = cells.withColumn("usual", _share("lang_times", "lang_total")).where("share > usual")
    return apart.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                        F.expr("(share - usual) * (share - usual) div usual").alias("value")).withColumn("rank", _rank()).where(F.col("rank") <= top)


def _rank() -> Column:
    return F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
