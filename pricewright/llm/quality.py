"""Text quality by a language model of trusted documents.

For each language an interpolated modified Kneser-Ney model of word pairs is
estimated from all trusted documents. Words are runs of letters and digits, single
signs, and single characters of three or more UTF-8 bytes, among them those of
scripts without spaces. Spark counts the pairs, so model and counts grow with the
collection and with the number of languages.

The log probability of a text is a sum over its distinct words and pairs, in which
those that the model lacks count nothing:

* a word adds what it has over an unknown word, and the share that it leaves as a
  context to unseen pairs;
* a known pair adds what it has over an unseen pair of the same words.

Pairs that occur once in the trusted texts shape the discounts but are not part of the
model: there are more of them than of all others, and they say little.

The commonest entries of the model go to all tasks, and the other ones are joined to
the documents that may hold them. A trusted document is judged by the counts of the
others. A document is kept while its perplexity is at most a high quantile of the
trusted documents of its language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.llm import tokens
from pricewright.llm.common import likely_members, passing_tables, read_table, settle, without

PRIOR = 20  # words of average text that every document is taken to have besides its own
COMMON = 1 << 20  # entries of the model that all tasks hold; the others are joined
FLUSH = 1 << 20  # word pairs that a task puts together
BITS = 27  # of a bitmap of entries: 16 MB
EDGE = np.uint64(0x5851F42D4C957F2D)  # the word before the first and after the last one

PAIR_KEY = "shiftleft(first, 1) ^ second AS key"

# What a byte is: white space, part of a longer word, a word by itself, or the rest of the character before it.
SPACE, PART, SINGLE, REST = range(4)
KIND_OF = np.array([SPACE if tokens.SPACES[b] else PART if chr(b).isalnum() and b < 128 or 128 <= b < 0xE0 else SINGLE
                    for b in range(256)], np.uint8)


class Model(NamedTuple):
    """Counts of word pairs (code, first, second, n), what is known of every word, and the discounts by language."""
    pairs: DataFrame
    words: DataFrame
    languages: DataFrame

    def sizes(self) -> DataFrame:
        """Key and number of occurrences of every entry. One occurrence of a pair does not
        count, so that a trusted document does not keep pairs in the model that occur once elsewhere."""
        return self.words.select(F.col("word").alias("key"), F.col("total").alias("n")).unionByName(
            self.pairs.selectExpr(PAIR_KEY, "n - 1 AS n"))

    def gains(self, wanted: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Key, gain in log probability and occurrences of the entries that ``wanted``
        keeps. Only those pairs are joined to their words."""
        lone = self.words.select(F.col("word").alias("key"), F.log(F.col("left") / F.col("total") * F.col("p") / F.col("least"))
                                 .alias("gain"), F.col("total").alias("n"))
        both = (wanted(self.pairs.selectExpr("*", PAIR_KEY)).join(self.words.select(F.col("word").alias("first"), "left"), "first")
                .join(self.words.select(F.col("word").alias("second"), "p"), "second").join(self.languages, "code")
                .select("key", F.log1p((F.col("n") - _cut("n", "p")) / (F.col("left") * F.col("p"))).alias("gain"),
                        (F.col("n") - 1).alias("n")))
        return wanted(lone).unionByName(both)


class Common(NamedTuple):
    """The commonest entries by key, and bitmaps of the others: all, and those that occur more than once."""
    keys: np.ndarray
    gains: np.ndarray
    counts: np.ndarray
    others: np.ndarray
    repeated: np.ndarray


def words(data: np.ndarray, bounds: np.ndarray, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of rows ``first`` to ``last``, and the bounds of each row's words."""
    part, cuts = data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
    kind = KIND_OF[part]
    for lead, place in ((0xE0, 1), (0xE0, 2), (0xF0, 3)):
        at = np.flatnonzero(part >= lead) + place
        kind[at[at < len(part)]] = REST
    begins = kind == SINGLE
    begins[1:] |= (kind[1:] == PART) & (kind[:-1] != PART)
    heads = cuts[:-1][cuts[:-1] < cuts[1:]]
    begins[heads] = kind[heads] != SPACE
    starts = np.flatnonzero(begins)
    stops = np.flatnonzero(begins | (kind == SPACE))
    stops = np.append(stops, len(part))
    return tokens.spans_hash(part, starts, stops[np.searchsorted(stops, starts, "right")]), np.searchsorted(starts, cuts)


def pairs(data: np.ndarray, bounds: np.ndarray, first: int, last: int, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring words, as hashes that include the language, and the row of each
    pair. An edge stands before and after each text, so that every word is once the
    first and once the second of a pair."""
    found, cuts = words(data, bounds, first, last)
    full = np.flatnonzero(np.diff(cuts))
    found = np.insert(found, cuts[full], EDGE)
    row = np.repeat(full, np.diff(cuts)[full] + 1)
    found = tokens.mixed(found ^ tokens.mixed(codes[row].view(np.uint64)))
    after = np.arange(1, len(found) + 1)
    ends = np.cumsum(np.diff(cuts)[full] + 1)
    after[ends - 1] = np.concatenate([[0], ends[:-1]])[:len(ends)]
    return found, found[after], row


def _pair_key(first, second):
    return (first << np.uint64(1)) ^ second


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every word the distinct words after it, each with its number of times."""
    def lists(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        codes, one, two = (np.concatenate(x) for x in zip(*held))
        order = np.lexsort((two, one))
        codes, one, two = codes[order], one[order], two[order]
        at = np.flatnonzero(np.concatenate([[True], (one[1:] != one[:-1]) | (two[1:] != two[:-1])])[:len(one)])
        times = np.diff(np.append(at, len(one))).astype(np.int32)
        codes, one, two = codes[at], one[at], two[at]
        heads = np.flatnonzero(np.concatenate([[True], one[1:] != one[:-1]])[:len(one)])
        bounds = pa.array(np.append(heads, len(one)).astype(np.int32))
        return pa.RecordBatch.from_arrays([
            pa.array(codes[heads]), pa.array(one[heads].view(np.int64)), pa.ListArray.from_arrays(bounds, pa.array(two.view(np.int64))),
            pa.ListArray.from_arrays(bounds, pa.array(times))], ["code", "first", "second", "n"])

    held, size = [], 0
    for batch in tokens.small(batches, 1):
        codes = batch.column(0).to_numpy(zero_copy_only=False)
        data, bounds = tokens.text_buffer(batch.column(1))
        for first, last in tokens.row_chunks(bounds):
            one, two, row = pairs(data, bounds, first, last, codes[first:last])
            held.append((codes[first:last][row], one, two))
            size += len(one)
            if size >= FLUSH:
                yield lists(held)
                held, size = [], 0
    if held:
        yield lists(held)


def _tally(n: str, name: str) -> list[Column]:
    """How many counts are 1, 2, 3 and 4."""
    return [F.count_if(F.col(n) == k).alias(f"{name}{k}") for k in range(1, 5)]


def _cuts(name: str) -> list[Column]:
    """Discounts of counts of 1, 2 and more, from the tally of that name."""
    n = [None, *(F.col(f"{name}{k}").cast("double") for k in range(1, 5))]
    whole = reduce(lambda a, b: a & b, (x > 0 for x in n[1:]))
    y = n[1] / (n[1] + 2 * n[2])
    return [F.when(whole, F.least(F.greatest(k - (k + 1) * y * n[k + 1] / n[k], F.lit(0.1)), F.lit(float(k))))
            .otherwise(k / 2).alias(f"{name}_cut{k}") for k in (1, 2, 3)]  # above 0: unseen words stay possible


def _cut(n: str, name: str) -> Column:
    return F.when(F.col(n) == 1, F.col(f"{name}_cut1")).when(F.col(n) == 2, F.col(f"{name}_cut2")).otherwise(F.col(f"{name}_cut3"))


def train(trusted: DataFrame) -> Model:
    """The model of the texts in ``trusted`` (code of the language, text)."""
    # Lists travel by their first word, which is then sent once and not with every pair.
    lists = trusted.select("code", "text").mapInArrow(_count, "code long, first long, second array<long>, n array<int>")
    counted = settle(lists.repartition("first").selectExpr("code", "first", "inline(arrays_zip(second, n))")
                     .groupBy("code", "first", "second").agg(F.sum("n").alias("n")), "quality-pairs")
    before = counted.groupBy("code", F.col("second").alias("word")).agg(F.count("*").alias("kinds"), F.sum("n").alias("total"))
    before = settle(before, "quality-words")
    of_pairs = counted.groupBy("code").agg(F.count("*").alias("all_pairs"), *_tally("n", "p"))
    of_words = before.groupBy("code").agg(F.count("*").alias("all_words"), *_tally("kinds", "w"))
    languages = of_pairs.join(of_words, "code").select("code", "all_pairs", "all_words", *(f"w{k}" for k in range(1, 5)),
                                                       *_cuts("p"), *_cuts("w"))
    more = F.col("all_words") - F.col("w1") - F.col("w2")
    spare = (F.col("w_cut1") * F.col("w1") + F.col("w_cut2") * F.col("w2") + F.col("w_cut3") * more) / F.col("all_pairs")
    languages = settle(languages.withColumn("least", spare / (F.col("all_words") + 1)), "quality-languages")
    after = counted.groupBy(F.col("first").alias("word")).agg(
        F.count_if(F.col("n") == 1).alias("c1"), F.count_if(F.col("n") == 2).alias("c2"), F.count_if(F.col("n") > 2).alias("c3"))
    # Occurrences left to pairs that the model lacks, among them all that occur once.
    left = F.col("c1") + F.col("c2") * F.col("p_cut2") + F.col("c3") * F.col("p_cut3")
    known = settle(before.join(after, "word").join(languages, "code").select(
        "word", "total", left.alias("left"), ((F.col("kinds") - _cut("kinds", "w")) / F.col("all_pairs") + F.col("least")).alias("p"),
        "least"), "quality-known")
    return Model(counted.where("n > 1"), known, languages)


def _bitmap(keys: DataFrame) -> np.ndarray:
    """A bitmap of the low bits of the keys, of fixed size."""
    place = F.col("key").bitwiseAND((1 << BITS) - 1) + 1
    bitmap = np.zeros(1 << BITS - 3, np.uint8)
    for row in (keys.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).toLocalIterator()):
        bitmap[(row.bucket - 1) * 4096:row.bucket * 4096] = np.frombuffer(row.bits, np.uint8)
    return bitmap


def _marked(keys: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    at = (keys & np.uint64((1 << BITS) - 1)).astype(np.int64)
    return (bitmap[at >> 3] >> (at & 7).astype(np.uint8)) & 1 > 0


def _common(model: Model) -> tuple[Common, Column]:
    """The commonest entries with bitmaps of the others, and the condition for being another."""
    size, entries, least, held = F.floor(F.log2("n") * 8), model.sizes(), 1 << 31, 0
    for row in sorted(entries.groupBy(size.alias("size")).count().collect(), reverse=True):  # some hundred sizes at most
        held += row[1]
        if held > COMMON:
            break
        least = row.size
    common = model.gains(lambda rows: rows.where(size >= least)).toArrow()
    keys = common["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    others = entries.where(size < least)
    return Common(keys[order], common["gain"].to_numpy()[order], common["n"].to_numpy()[order],
                  _bitmap(others), _bitmap(others.where("n > 1"))), size < least


def _score(batches: Iterator[pa.RecordBatch], common: Common) -> Iterator[pa.RecordBatch]:
    """Length and gain of every text by the common entries, and which others it may have."""
    for batch in tokens.small(batches, 4):
        codes, trusted = (batch.column(i).to_numpy(zero_copy_only=False) for i in (2, 3))
        data, bounds = tokens.text_buffer(batch.column(4))
        for first, last in tokens.row_chunks(bounds):
            one, two, row = pairs(data, bounds, first, last, codes[first:last])
            keys, rows = np.concatenate([one, _pair_key(one, two)]), np.concatenate([row, row])
            order = np.lexsort((keys, rows))
            keys, rows = keys[order], rows[order]
            at = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])])[:len(keys)])
            n = np.diff(np.append(at, len(keys)))
            keys, rows = keys[at], rows[at]
            own = np.where(trusted[first:last][rows], n, 0)
            gain, seen = np.zeros(len(keys)), np.zeros(len(keys), bool)
            if len(common.keys):
                place = np.minimum(np.searchsorted(common.keys, keys), len(common.keys) - 1)
                seen = common.keys[place] == keys
                total = common.counts[place]
                rest = np.where(seen, np.maximum(total - own, 0) / total, 0)
                gain = np.log1p(np.where(rest > 0, np.expm1(common.gains[place].astype(float)) * rest, 0))
            # What a trusted document has and what occurs once is its own.
            open_ = ~seen & np.where(own > 0, _marked(keys, common.repeated), _marked(keys, common.others))
            size = last - first
            lists = pa.array(np.searchsorted(rows[open_], np.arange(size + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([
                *(batch.column(i).slice(first, size) for i in range(4)), pa.array(np.bincount(row, minlength=size)),
                pa.array(np.bincount(rows, gain * n, size)), pa.ListArray.from_arrays(lists, pa.array(keys[open_].view(np.int64))),
                pa.ListArray.from_arrays(lists, pa.array(n[open_].astype(np.int32)))],
                ["id", "lang", "code", "trusted", "length", "gain", "keys", "times"])


def _scores(docs: DataFrame, model: Model) -> tuple[DataFrame, Column]:
    """What ``_score`` finds, by row, and the condition for entries that are still to be joined."""
    common, other = _common(model)
    held = docs.sparkSession.sparkContext.broadcast(common)
    scores = settle(docs.select("id", "lang", "code", "trusted", "text").mapInArrow(
        lambda it: _score(it, held.value), "id long, lang string, code long, trusted boolean, length long, gain double, "
                                           "keys array<long>, times array<int>")
        .withColumn("row", F.monotonically_increasing_id()), "quality-scores")
    held.destroy()  # every executor has it in memory and on disk
    return scores, other


def _surprise(docs: DataFrame, model: Model) -> DataFrame:
    """Words of every text and minus its log probability; null without a model of its language."""
    scores, other = _scores(docs, model)
    own = F.when(F.col("trusted"), F.col("times")).otherwise(0)
    rest = F.greatest(F.col("n") - own, F.lit(0)) / F.col("n")
    asked = scores.select(F.explode("keys").alias("key"))
    others = settle(model.gains(lambda rows: likely_members(rows.where(other), asked, "key").where("likely").drop("likely")),
                    "quality-others")
    more = (scores.select("row", "trusted", F.explode(F.arrays_zip("keys", "times")).alias("e"))
            .select("row", "trusted", F.col("e.keys").alias("key"), F.col("e.times").alias("times")).join(others, "key")
            .groupBy("row").agg(F.sum(F.log1p(F.expm1("gain") * rest) * F.col("times")).alias("more")))
    unknown = model.languages.select("code", F.log("least").alias("unknown"))
    return settle(scores.drop("keys", "times").join(more, "row", "left").join(unknown, "code", "left").select(
        "id", "lang", "code", "trusted", "length",
        (-F.col("length") * F.col("unknown") - F.col("gain") - F.coalesce("more", F.lit(0.0))).alias("surprise")), "quality-surprise")


def _with_trust(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """``docs`` with the column ``trusted``. One bitmap knows the trusted ids and another
    one the ids that the first takes for trusted by mistake, so that ids are shuffled
    but no texts, besides those of the few documents that are in both."""
    known = likely_members(docs, trusted_ids, "id").withColumnRenamed("likely", "known")
    mistaken = settle(known.where("known").select("id").join(trusted_ids, "id", "left_anti").distinct(), "quality-mistaken")
    marked = likely_members(known, mistaken, "id")
    found = trusted_ids.select("id", F.lit(True).alias("found"))
    return (marked.where("not (known and likely)").select(*docs.columns, F.col("known").alias("trusted"))
            .unionByName(marked.where("known and likely").join(found, "id", "left")
                         .select(*docs.columns, F.coalesce("found", F.lit(False)).alias("trusted"))))


def text_quality(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 lang_col: str = "lang", quantile: float = 0.998, margin: float = 1.1) -> DataFrame:
    """Perplexity of every document and whether it is kept.

    ``trusted_ids`` has the ids of trusted documents in the column ``id``.
    Returns one row per input row: ``id_col``, lang, perplexity, threshold
    (``margin`` times that ``quantile`` of the trusted documents of the language) and
    kept. Null counts as a language. Null and empty texts have average perplexity and
    are kept. So is everything in a language without trusted documents, as nothing
    tells good from bad there: perplexity 1, threshold infinite. Other columns are
    ignored; an empty table gives an empty result."""
    docs = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{lang_col}`").alias("lang"),
                       F.xxhash64(F.col(f"`{lang_col}`")).alias("code"), F.col(f"`{text_col}`").alias("text"))
    docs = _with_trust(docs, trusted_ids.where(F.col("id").isNotNull()).select("id").distinct())
    rated = _surprise(docs, train(docs.where("trusted")))
    usual = rated.where("trusted and length > 0").groupBy("code").agg((F.sum("surprise") / F.sum("length")).alias("usual"))
    perplexity = F.exp((F.col("surprise") + PRIOR * F.col("usual")) / (F.col("length") + PRIOR))
    rated = rated.join(usual, "code", "left").select(
        "id", "lang", "code", "trusted", "length", F.coalesce(perplexity, F.lit(1.0)).alias("perplexity"))
    cut = F.percentile_approx("perplexity", quantile, 100_000) * margin
    limits = settle(rated.where("trusted").groupBy("code").agg(cut.alias("threshold"), F.max("length").alias("longest"))
                    .where("longest > 0").drop("longest"), "quality-thresholds")
    threshold = F.coalesce("threshold", F.lit(float("inf")))
    return rated.join(limits, "code", "left").select(F.col("id").alias(id_col), "lang", "perplexity", threshold.alias("threshold"),
                                                     (F.col("perplexity") <= threshold).alias("kept"))


def trusted_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ids of documents labelled as good and not toxic."""
    return read_table(spark, sf_dir, "labels").where("quality = 1 and toxic = 0").select(F.col("doc_id").alias("id"))


def keep_good_documents(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """The documents, with all their columns, that ``text_quality`` keeps. Of rows
    with one id all stay if one does."""
    with passing_tables(docs.sparkSession):
        rated = text_quality(docs, trusted_ids).where("doc_id is not null")
        gone = settle(rated.groupBy(F.col("doc_id").alias("gone")).agg(F.max("kept").alias("kept"))
                      .where("not kept").select("gone"), "quality-gone", lasting=True)
    return without(docs, gone, "doc_id")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Perplexity and verdict of every document, judged by the trusted ones."""
    return text_quality(read_table(spark, sf_dir, "documents"), trusted_documents(spark, sf_dir))
