"""Collocations: phrases whose words belong together, found with Toivonen's sampling method.

A phrase can only be frequent if the phrases it contains are. A sample of the texts proposes
frequent phrases. One pass over all texts then counts them together with their negative
border: phrases that weren't proposed although everything inside them was. Most are rare, so
this pass counts hashes only. The second pass counts the words themselves of what proved
frequent. If part of the border did, the sample was wrong there, and the same pass counts
every phrase that could now be frequent too: what hasn't been counted passes for frequent, so
nothing is left to count after it. The sample saves work; it never changes a result.

Tasks must know which phrases are proposed. They get a bitmap of a fixed size, whatever the
size of the corpus. Two phrases can share a bit; then a phrase is counted in vain, but none
is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake.llm.staging import staged
from pricelake.sources.tables import Tables

LONGEST = 4  # words of a phrase
LEAST = 30  # occurrences of a frequent phrase
TOP = 2000
REDUNDANT = 80  # per cent of a phrase's occurrences that lie inside one longer phrase
SAMPLED = 0.1  # share of the texts that proposes phrases
BITS = 1 << 27  # size of the bitmap of proposed phrases: 16 MB
CODE = (1 << 40) - 1  # what is kept of a phrase's hash: less to shuffle, and rare phrases seldom meet
PAGE = 1 << 19  # bits of it put together by one task
CHUNK = 1 << 22  # bytes of text counted at once
END = b"\xff"  # stands for the end of a piece; never part of UTF-8 text
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
PLAIN = bytes.maketrans(PIECE_ENDS + b"\tABCDEFGHIJKLMNOPQRSTUVWXYZ", END * len(PIECE_ENDS) + b" abcdefghijklmnopqrstuvwxyz")


def chunks(texts: Iterator[str | None]) -> Iterator[tuple[list[bytes], int]]:
    """(words, repeated): words of about CHUNK bytes of text, with END where a piece ends.

    A piece may go on in the next chunk, which then begins with ``repeated`` words of this one.
    """
    held, size = [], 0
    for text in texts:
        data = (text or "").encode().translate(PLAIN).replace(END, b" " + END + b" ")
        if len(data) > CHUNK:
            yield from long_text(data)
        elif data:
            held.append(data)
            size += len(data)
            if size > CHUNK:
                yield (b" " + END + b" ").join(held).split(), 0
                held, size = [], 0
    if held:
        yield (b" " + END + b" ").join(held).split(), 0


def long_text(data: bytes) -> Iterator[tuple[list[bytes], int]]:
    start, last = 0, []
    while start < len(data):
        stop = data.find(b" ", start + CHUNK)
        stop = len(data) if stop < 0 else stop
        words = last + data[start:stop].split()
        yield words, len(last)
        start, last = stop, words[1 - LONGEST :]


def mixed(codes: np.ndarray, more: np.ndarray) -> np.ndarray:
    codes = (codes ^ more) * np.uint64(0x9E3779B97F4A7C15)
    return codes ^ (codes >> np.uint64(31))


def proposed(bitmap: np.ndarray | None, codes: np.ndarray) -> np.ndarray:
    """Whether phrases are in the bitmap; without a bitmap all are."""
    if bitmap is None:
        return np.ones(len(codes), bool)
    at = codes & np.uint64(BITS - 1)
    return (bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def count_phrases(
    lang: str, words: list[bytes], repeated: int = 0, bitmap: np.ndarray | None = None, earlier: np.ndarray | None = None
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(size, codes, starts, counts) of the phrases to count, by number of words.

    These are the phrases whose two parts, without the last and without the first word, are
    in ``bitmap``. With ``earlier``, the bitmap of the pass before, only phrases that are in
    ``bitmap`` themselves are counted, and what that pass didn't count passes for frequent.
    ``starts`` says where in ``words`` each phrase occurs first.
    """
    numbers = {w: i for i, w in enumerate(dict.fromkeys([END, *words]))}
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, numbers), np.uint64, len(numbers))
    starts = np.flatnonzero(ids)
    keys = ids[starts]
    which_before = np.zeros(len(ids) + 1, np.int64)  # by start: which phrase of one word less
    codes_before = np.array([xxhash.xxh3_64_intdigest(lang)], np.uint64)
    done = np.full(len(ids) + 1, earlier is not None)  # by start: whether it was counted before
    for size in range(1, LONGEST + 1):
        found, at, which = np.unique(keys, return_index=True, return_inverse=True)
        if not len(found):
            return
        at = starts[at]
        codes = mixed(codes_before[which_before[at]], hashes[ids[at + size - 1]])
        # What lies in the repeated words was counted with the last chunk.
        counts = np.bincount(which[starts + size > repeated], minlength=len(found))
        now = proposed(bitmap, codes)
        if earlier is not None:
            now |= ~done[at]
        shown = (counts > 0) & (now if earlier is not None else True)
        yield size, codes[shown].view(np.int64), at[shown], counts[shown]
        # A longer phrase starts where this one and the one after it are proposed.
        here = np.full(len(ids) + 1, -1)
        here[starts] = which
        starts = starts[here[starts + 1] >= 0]
        left, right = here[starts], here[starts + 1]
        if earlier is not None:
            then = done[at] & proposed(earlier, codes)
            done[starts] = then[left] & then[right]
        both = now[left] & now[right]
        starts = starts[both]
        keys = left[both] * len(numbers) + ids[starts + size]
        which_before, codes_before = here, codes


def _chunks_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], int]]:
    """(lang, words, repeated): the chunks of batches of (lang, text)."""
    for batch in batches:
        langs = batch.column(0)
        for lang in pc.unique(langs):
            texts = batch.column(1).filter(pc.equal(langs, lang))
            for words, repeated in chunks(text.as_py() for text in texts):
                yield lang.as_py(), words, repeated


def _counted_codes(texts: DataFrame, bitmap: Broadcast | None = None) -> DataFrame:
    """(code, n): how often each phrase to count occurs; without a bitmap, all but the longest."""
    longest = LONGEST if bitmap else LONGEST - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, repeated in _chunks_by_language(batches):
            for size, codes, _, counts in count_phrases(lang, words, repeated, bitmap and bitmap.value):
                if size <= longest:
                    yield pa.RecordBatch.from_arrays([pa.array(codes & CODE), pa.array(counts)], ["code", "n"])

    return texts.mapInArrow(run, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def _counted(texts: DataFrame, bitmap: Broadcast, earlier: Broadcast) -> DataFrame:
    """(lang, size, phrase, n); size 0 has the number of all words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(lang: str, size: int, phrases: list[bytes], counts: np.ndarray) -> pa.RecordBatch:
            same = (pa.repeat(pa.scalar(x, t), len(counts)) for x, t in ((lang, pa.string()), (size, pa.int32())))
            texts = pa.array(phrases, pa.binary()).cast(pa.string())
            return pa.RecordBatch.from_arrays([*same, texts, pa.array(counts)], ["lang", "size", "phrase", "n"])

        for lang, words, repeated in _chunks_by_language(batches):
            yield rows(lang, 0, [b""], np.array([len(words) - words.count(END) - repeated + words[:repeated].count(END)]))
            for size, _, starts, counts in count_phrases(lang, words, repeated, bitmap.value, earlier.value):
                yield rows(lang, size, [b" ".join(words[i : i + size]) for i in starts.tolist()], counts)

    counted = texts.mapInArrow(run, "lang string, size int, phrase string, n long")
    return counted.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))


def _bitmap(codes: DataFrame) -> np.ndarray:
    """The bitmap of all ``code`` values, of BITS whatever their number."""

    def page(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(PAGE, bool)
        bits[rows["at"].to_numpy() % PAGE] = True
        return pd.DataFrame({"page": [key[0]], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    at = codes.select(F.col("code").bitwiseAND(F.lit(BITS - 1)).alias("at")).distinct()
    pages = at.groupBy(F.expr(f"at div {PAGE}").alias("page")).applyInPandas(page, "page long, bits binary").collect()
    bitmap = np.zeros(BITS // PAGE * PAGE // 8, np.uint8)
    for number, bits in pages:
        bitmap[number * PAGE // 8 :][: PAGE // 8] = np.frombuffer(bits, np.uint8)
    return bitmap


def frequent_phrases(
    df: DataFrame, least: int = LEAST, sampled: float = SAMPLED, lang_col: str = "lang", text_col: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """(phrases, totals): (lang, size, phrase, n) of all phrases of up to LONGEST words that occur
    ``least`` times, and (lang, words) with the number of words of each language.

    Texts are lower-cased (A-Z) and cut into pieces at ``.,;:!?`` and line ends; phrases lie
    within a piece. A null language is ``und``; null and empty texts have no words; repeated
    rows count each time.
    """
    texts = df.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    in_sample = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(sampled * (1 << 20))
    shared = df.sparkSession.sparkContext.broadcast
    guess = shared(_bitmap(_counted_codes(texts.filter(in_sample)).filter(F.col("n") >= max(1, round(least * sampled)))))
    known = shared(_bitmap(_counted_codes(texts, guess).filter(F.col("n") >= least)))
    counted = staged(_counted(texts, known, guess).filter((F.col("n") >= least) | (F.col("size") == 0)), "phrases")
    return counted.filter("size > 0"), counted.filter("size = 0 AND n > 0").select("lang", F.col("n").alias("words"))


def _joined(words: Column, start: int | Column, length: int | Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def score_phrases(phrases: DataFrame, redundant: int = REDUNDANT) -> DataFrame:
    """(lang, phrase, a, l, r, score) of the phrases of two or more words that stand for themselves.

    ``phrases``: rows of ``frequent_phrases``. A phrase that occurs ``a`` times is cut in two
    parts that occur ``l`` and ``r`` times; its score is the least of 2,000,000 a / (l + r) over
    all cuts. Phrases found mostly inside one longer phrase are left out.
    """
    words = F.split("phrase", " ")
    long = phrases.filter("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), words.alias("w"))
    cuts = long.select("lang", "phrase", "a", "w", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.select(
        "lang", "phrase", "a", "cut", _joined(F.col("w"), 1, F.col("cut")).alias("first"),
        _joined(F.col("w"), F.col("cut") + 1, F.size("w")).alias("rest"),
    )
    first, rest = (phrases.select("lang", F.col("phrase").alias(p), F.col("n").alias(n)) for p, n in (("first", "l"), ("rest", "r")))
    score = F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 div (CAST(l AS DECIMAL(20, 0)) + r)")
    best = (
        cuts.join(first, ["lang", "first"])
        .join(rest, ["lang", "rest"])
        .groupBy("lang", "phrase")
        .agg(F.first("a").alias("a"), F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
    )
    inner = [(start, size) for size in range(2, LONGEST) for start in range(1, LONGEST - size + 2)]
    inside = F.array(*(F.when(F.lit(start + size - 1) <= F.size("w"), F.when(F.lit(size) < F.size("w"), _joined(F.col("w"), start, size))) for start, size in inner))
    covered = (
        long.filter("size > 2")
        .select("lang", F.explode(inside).alias("phrase"), F.col("a").alias("longer"))
        .filter("phrase IS NOT NULL")
        .groupBy("lang", "phrase")
        .agg(F.max("longer").alias("longer"))
    )
    mostly = F.expr(f"CAST(longer AS DECIMAL(20, 0)) * 100 >= CAST(a AS DECIMAL(20, 0)) * {redundant}")
    return best.join(covered, ["lang", "phrase"], "left").filter(F.col("longer").isNull() | ~mostly).select("lang", "phrase", "a", "best.l", "best.r", "best.score")


def collocations(df: DataFrame, top: int = TOP, least: int = LEAST, **options) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language by score.

    ``n`` is the number of words of the language; ``options`` are those of ``frequent_phrases``.
    """
    phrases, totals = frequent_phrases(df, least, **options)
    by_score = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = score_phrases(phrases).withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("words").alias("n"), "score")


def document_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The leading phrases of each language of the documents."""
    return collocations(Tables(spark, base_dir).documents.select("lang", "text"))
