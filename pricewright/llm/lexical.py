"""Ranked lexical search with K2-treaps.

The grid of terms and documents holds an impact wherever a document has a term. It
is kept as a quadtree without its empty cells, in which every cell knows the largest
impact below it. For each set of documents:

1. Spark counts words and terms; only terms that an item asks for get a row.
2. Every range of documents becomes one treap, whose columns are in order of id.
3. An item follows the rows of all its terms at once. What their cells can add up to
   bounds the score of a range of documents, so the best ranges are halved first, and
   those below the item's last hit are left out.

Terms are told apart by 64-bit hashes. All arithmetic on scores is in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewright.llm import tokens
from pricewright.llm.common import read_table, settle

ASKED = 1 << 20  # terms of items that are searched for together, roughly
POSTINGS = 1 << 21  # of one treap, roughly
CELLS = 1 << 14  # looked at in one step of a descent
ONES = np.array([bin(i).count("1") for i in range(16)])


class Items(NamedTuple):
    """The terms that items ask for (sorted), and for each item the rows of its terms."""
    terms: np.ndarray
    numbers: list[int]
    rows: list[np.ndarray]


class Level(NamedTuple):
    """The cells of one size: which quarters exist, where the first one is, and the largest impact."""
    quarters: np.ndarray
    first: np.ndarray
    most: np.ndarray


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tokens.small(batches, 1):
        data, bounds = tokens.text_buffer(batch.column(1))
        for i in range(len(batch)):
            terms = np.unique(tokens.word_hashes(data, bounds, i, i + 1, tokens.SIGNS)[0])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(np.full(len(terms), i))), pa.array(terms.view(np.int64))],
                                             ["item", "term"])


def _postings(batches: Iterator[pa.RecordBatch], asked: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Number of words of every document, and the asked terms that it has with how often."""
    for batch in tokens.small(batches, 1):
        data, bounds = tokens.text_buffer(batch.column(1))
        for first, last in tokens.row_chunks(bounds):
            words, cuts = tokens.word_hashes(data, bounds, first, last, tokens.SIGNS)
            row = np.repeat(np.arange(last - first), np.diff(cuts))
            at = np.minimum(np.searchsorted(asked, words), len(asked) - 1)
            hit = asked[at] == words
            found, times = np.unique(row[hit] * len(asked) + at[hit], return_counts=True)
            lists = pa.array(np.searchsorted(found, np.arange(last - first + 1) * len(asked)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(first, last - first), pa.array(np.diff(cuts)),
                pa.ListArray.from_arrays(lists, pa.array((found % len(asked)).astype(np.int32))),
                pa.ListArray.from_arrays(lists, pa.array(times.astype(np.int32)))], ["id", "n", "terms", "times"])


def _spread(x: np.ndarray) -> np.ndarray:
    """Numbers below 2**31 with a free bit after each of theirs."""
    x = x.astype(np.int64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | x << shift) & mask
    return x


def treap(rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray) -> list[Level]:
    """The levels of the quadtree over the given points, from the whole grid down to single points."""
    cells = _spread(rows) << 1 | _spread(columns)
    order = np.argsort(cells)
    cells, most = cells[order], impacts[order]
    levels = [Level(np.zeros(len(cells), np.uint8), np.zeros(len(cells), np.int64), most)]
    for _ in range(max(int(rows.max()), int(columns.max())).bit_length()):
        first = np.flatnonzero(np.diff(cells >> 2, prepend=-1))
        most = np.maximum.reduceat(most, first)
        levels.append(Level(np.bitwise_or.reduceat((1 << (cells & 3)).astype(np.uint8), first), first, most))
        cells = cells[first] >> 2
    return levels[::-1]


def best_columns(levels: list[Level], rows: np.ndarray, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Columns and sums of weighted impacts in ``rows``: the ``k`` largest that are at
    least ``least``, and those that equal the last of them."""
    depth, at_once = len(levels) - 1, max(1, CELLS // len(rows))
    # By level: start of each range of columns, cell of every row in it (-1: none) and largest possible sum.
    none = np.zeros(0, np.int64), np.zeros((0, len(rows)), np.int64), np.zeros(0, np.int64)
    waiting = [none] * (depth + 1)
    waiting[0] = np.zeros(1, np.int64), np.zeros((1, len(rows)), np.int64), np.array([weights.sum() * int(levels[0].most[0])])
    columns, sums = none[0], none[0]
    while True:
        level = max(range(depth + 1), key=lambda i: (waiting[i][2].max(initial=-1), i))
        start, cells, bound = waiting[level]
        if bound.max(initial=-1) < least:
            return columns, sums
        if level == depth:
            columns, sums = np.concatenate([columns, start]), np.concatenate([sums, bound])
            waiting[level] = none
            if len(sums) >= k:
                least = max(least, int(np.partition(sums, -k)[-k]))
                columns, sums = columns[sums >= least], sums[sums >= least]
            continue
        rest = np.argsort(-bound, kind="stable")
        rest = rest[bound[rest] >= least]
        now, rest = rest[:at_once], rest[at_once:]
        waiting[level] = start[rest], cells[rest], bound[rest]
        here, below = levels[level], levels[level + 1]
        quarter = (rows >> (depth - level - 1) & 1) * 2
        for half in (0, 1):
            held = here.quarters[cells[now]]
            there = (cells[now] >= 0) & (held >> (quarter + half) & 1 > 0)
            child = np.where(there, here.first[cells[now]] + ONES[held & ((1 << (quarter + half)) - 1)], -1)
            most = np.where(there, below.most[child], 0) @ weights
            good = most >= least
            old = waiting[level + 1]
            waiting[level + 1] = (np.concatenate([old[0], start[now][good] * 2 + half]), np.concatenate([old[1], child[good]]),
                                  np.concatenate([old[2], most[good]]))


def _search(batches: Iterator[pa.RecordBatch], items: Items, weights: np.ndarray, documents: int, words: int,
            k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best documents of the task for every item."""
    ids, scores = ([np.zeros(0, np.int64)] * len(items.numbers) for _ in "is")

    def look(held: list[pa.RecordBatch]) -> None:
        table = pa.Table.from_batches(held).sort_by("id")
        lists = table["terms"].combine_chunks()
        rows, times = (x.flatten().to_numpy().astype(np.int64) for x in (lists, table["times"].combine_chunks()))
        number, n = table["id"].to_numpy(), table["n"].to_numpy()
        if not len(rows):
            return
        column = np.repeat(np.arange(len(number)), lists.value_lengths().to_numpy())
        length = 10 + 90 * n * documents // words
        levels = treap(rows, column, 10 ** 9 * times // (1000 * times + 8 * length[column]))
        top = int(rows.max())
        for i, asked in enumerate(items.rows):
            asked = asked[(asked <= top) & (weights[asked] > 0)]
            if len(asked):
                least = int(scores[i][k - 1]) if len(scores[i]) >= k else 1
                found, score = best_columns(levels, asked, weights[asked], k, least)
                found, score = np.concatenate([ids[i], number[found]]), np.concatenate([scores[i], score])
                best = np.lexsort((found, -score))[:k]
                ids[i], scores[i] = found[best], score[best]

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch.column(2).flatten()) + len(batch)
        if size >= POSTINGS:
            look(held)
            held, size = [], 0
    if held:
        look(held)
    yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.array(items.numbers, np.int64), [len(x) for x in ids])),
                                      *(pa.array(np.concatenate([np.zeros(0, np.int64), *x])) for x in (ids, scores))],
                                     ["item", "doc_id", "score"])


def _of_block(docs: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """The best documents for the items of one block: item, doc_id and score."""
    spark = docs.sparkSession
    table = asked.select("item", "term").toArrow().sort_by([("item", "ascending"), ("term", "ascending")])  # about ASKED rows
    terms, row = np.unique(table["term"].to_numpy().view(np.uint64), return_inverse=True)
    numbers, first = np.unique(table["item"].to_numpy(), return_index=True)
    items = Items(terms, numbers.tolist(), np.split(row, first[1:]))
    postings = settle(docs.mapInArrow(lambda it: _postings(it, terms), "id long, n long, terms array<int>, times array<int>"),
                      "lexical-postings")
    documents, words, size = postings.select(F.count_if(F.col("n") > 0), F.sum("n"), F.sum(F.size("terms") + 1)).first()
    weights = np.zeros(len(terms), np.int64)
    for term, df in postings.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[term] = floor(1000 * log((2 * documents + 2) / (2 * df + 1)))
    held = spark.sparkContext.broadcast((items, weights))
    return (postings.where("id IS NOT NULL").coalesce(max(1, (size or 0) // POSTINGS))
            .mapInArrow(lambda it: _search(it, *held.value, documents, words, k), "item long, doc_id long, score long"))


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` best documents of ``docs`` for the text of every row of ``items``.

    Terms are runs of ASCII letters and digits and of all characters outside ASCII,
    A-Z lower-cased. Rare terms weigh more, and a term counts less in long documents.
    Returns ``item_col``, rank (from 1), doc_id and score (above 0), ties to the
    smaller id. Null and empty texts have no terms. Documents without id count in the
    statistics only. Repeated rows are documents and items of their own. Other
    columns are ignored; an empty table gives an empty result."""
    items = settle(items.select(F.monotonically_increasing_id().alias("item"), F.col(f"`{item_col}`").alias(item_col),
                                F.col(f"`{item_text_col}`").alias("text")), "lexical-items")
    asked = settle(items.select("item", "text").mapInArrow(_item_terms, "item long, term long"), "lexical-asked")
    docs = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    blocks, found = asked.count() // ASKED + 1, None
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block)
        if not own.isEmpty():
            hits = settle(_of_block(docs, own, k), "lexical-hits")
            found = hits if found is None else found.unionByName(hits)
    if found is None:
        found = docs.sparkSession.createDataFrame([], "item long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k).join(items.select("item", item_col), "item")
            .select(item_col, "rank", "doc_id", "score"))


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that come closest to each benchmark item, to find out where its text occurs."""
    return ranked_search(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
