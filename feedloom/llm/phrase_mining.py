"""Phrases whose words stand together more often than chance, by dynamic itemset counting.

A text's A-Z are lowered; punctuation and line ends divide it into pieces, and
phrases never cross them. The corpus is stored in shards that are scanned in
turn, over and over. Words are counted from the first scan on. As soon as both
phrases that a longer one consists of (all words but the last, all but the
first) have been found often enough, the longer one is counted too, from the
next scan until it has been through each shard once. So phrases of all lengths
are counted side by side, and counts are exact.

Tasks learn what to count from a bitmap with one hashed bit per phrase found
often enough. Bits are only ever set, so a phrase is counted in the scans where
its parts' bits are set now but were not yet set one whole cycle ago: one scan
of each shard, whether its parts are really frequent or only share their bits.
The bitmap grows with the corpus up to ``MOST_BITS``; beyond that, more phrases
than necessary are counted, with the same result.

Phrases are known by 64-bit hashes while they are counted. A null text has no
words and a null language counts as ``und``; without frequent phrases the result
is empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.llm.text import utf8
from feedloom.session import materialize, scratch_path

LONGEST = 5
SHARDS = 2
# Words that a task holds before it adds up their phrases.
HELD_WORDS = 500_000
LEAST_BITS, MOST_BITS = 1 << 16, 1 << 28

# 0xFF occurs in no UTF-8 text, so it can stand for the end of a piece.
END = b"\xff"
ENDS_AS_ONE = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", END * 10)

FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def words_and_ends(text: bytes) -> list[bytes]:
    """The text's words in order, with ``END`` after each piece."""
    return (text.lower().translate(ENDS_AS_ONE).replace(END, b" \xff ") + b" \xff").split()


def longer(phrases: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of the phrases with one more word each."""
    mixed = (phrases ^ (phrases >> np.uint64(31))) * FACTORS[0] + words
    return (mixed ^ (mixed >> np.uint64(29))) * FACTORS[1]


def is_set(bitmap: np.ndarray, phrases: np.ndarray) -> np.ndarray:
    """Whether each phrase's bit is set in the bitmap, a power of two of bits in bytes."""
    at = phrases & np.uint64(8 * len(bitmap) - 1)
    return (bitmap[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & np.uint8(1) > 0


def held_texts(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Words of many texts at a time, and for each word the hash of its text's language."""
    from xxhash import xxh3_64_intdigest

    words, langs, lengths = [], [], []
    for frame in frames:
        for lang, text in zip(frame["lang"], frame["text"]):
            found = words_and_ends(text)
            words += found
            langs.append(xxh3_64_intdigest(lang))
            lengths.append(len(found))
            if len(words) >= HELD_WORDS:
                yield words, np.repeat(np.array(langs, np.uint64), lengths)
                words, langs, lengths = [], [], []
    if words:
        yield words, np.repeat(np.array(langs, np.uint64), lengths)


def phrases_by_length(words: list[bytes], langs: np.ndarray, frequent: np.ndarray | None, earlier: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For 0 to ``LONGEST`` words, the places whose phrase of that length has frequent parts: (starts, hashes, before).

    ``before`` tells where the parts had their bits in the bitmap ``earlier`` as well. The phrase
    without words starts wherever a word does, so it counts the words; it and the words have no parts.
    """
    from xxhash import xxh3_64_intdigest

    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    starts = np.flatnonzero(hashes != np.uint64(xxh3_64_intdigest(END)))
    phrases = langs[starts]
    before = np.full(len(starts), earlier is not None)
    yield starts, phrases, before
    phrases = longer(phrases, hashes[starts])
    yield starts, phrases, before
    for n in range(2, LONGEST + 1):
        if frequent is None:
            return
        set_now = is_set(frequent, phrases)
        starts, phrases, before = starts[set_now], phrases[set_now], before[set_now]
        if earlier is not None:
            before &= is_set(earlier, phrases)
        # Both parts are there where the next place is taken too; ends of pieces have places of their own.
        both = np.flatnonzero(np.diff(starts) == 1)
        before = before[both] & before[both + 1]
        starts = starts[both]
        phrases = longer(phrases[both], hashes[starts + n - 1])
        yield starts, phrases, before


def scan(shard: DataFrame, frequent: np.ndarray | None, earlier: np.ndarray | None) -> DataFrame:
    """(phrase, n): how often each phrase that is to be counted now occurs in parts of the shard.

    ``frequent`` is the bitmap of now, ``earlier`` that of one cycle ago; None stands for the time before the first scan."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for words, langs in held_texts(frames):
            found = [phrases[~before] for _, phrases, before in phrases_by_length(words, langs, frequent, earlier)]
            unique, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pd.DataFrame({"phrase": unique.view(np.int64), "n": counts})

    return shard.mapInPandas(count, "phrase bigint, n bigint")


def bitmap_of(phrases: DataFrame, bits: int) -> np.ndarray:
    """A bitmap of so many bits with the bit of each phrase set."""
    at = F.col("phrase").bitwiseAND(F.lit(bits - 1))
    byte = F.shiftright(at, 3).alias("byte")
    value = F.bit_or(F.expr("shiftleft(1, cast(phrase & 7 AS int))")).alias("value")
    rows = phrases.groupBy(byte).agg(value).toArrow()
    bitmap = np.zeros(bits // 8, np.uint8)
    bitmap[rows["byte"].to_numpy()] = rows["value"].to_numpy()
    return bitmap


def count_phrases(shards: list[DataFrame], least: int) -> tuple[DataFrame, np.ndarray]:
    """(phrase, n) of every phrase found ``least`` times or more, and their bitmap."""
    cycle = len(shards)
    counts, bits, bitmaps = None, LEAST_BITS, [None]
    while True:
        now = len(bitmaps)
        earlier = bitmaps[now - cycle - 1] if now > cycle else None
        if now > cycle and earlier is None:
            earlier = np.zeros(bits // 8, np.uint8)
        found = scan(shards[(now - 1) % cycle], bitmaps[-1], earlier).withColumn("since", F.lit(now))
        found = found if counts is None else counts.unionByName(found)
        found = found.groupBy("phrase").agg(F.sum("n").alias("n"), F.min("since").alias("since"))
        # What has been through all shards and is still rare stays so.
        counts = materialize(found.where((F.col("n") >= least) | (F.col("since") > now - cycle + 1)), "phrase-counts")
        if now == 1:
            words = counts.agg(F.sum("n")).first()[0] or 0
            while bits < min(MOST_BITS, 2 * cycle * words // least):
                bits *= 2
        bitmaps.append(bitmap_of(counts.where(F.col("n") >= least), bits))
        if now >= cycle:
            last = bitmaps[now - cycle]
            if np.array_equal(bitmaps[-1], np.zeros(bits // 8, np.uint8) if last is None else last):
                return counts.where(F.col("n") >= least).select("phrase", "n"), bitmaps[-1]


def phrase_texts(docs: DataFrame, wanted: np.ndarray, frequent: np.ndarray) -> DataFrame:
    """(phrase, lang, words) for each phrase in the texts whose bit is set in ``wanted``."""

    def name(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from xxhash import xxh3_64_intdigest

        languages: dict[int, str] = {}

        def noted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                languages.update((xxh3_64_intdigest(lang), lang.decode()) for lang in frame["lang"].unique())
                yield frame

        known = np.zeros(0, np.uint64)
        for words, langs in held_texts(noted(frames)):
            for n, (starts, phrases, _) in enumerate(phrases_by_length(words, langs, frequent)):
                asked = is_set(wanted, phrases)
                new, first = np.unique(phrases[asked], return_index=True)
                fresh = ~np.isin(new, known, assume_unique=True)
                known = np.concatenate((known, new[fresh]))
                at = starts[asked][first[fresh]].tolist()
                texts = [b" ".join(words[i : i + n]).decode("utf-8", "replace") for i in at]
                names = [languages[lang] for lang in langs[at].tolist()]
                yield pd.DataFrame({"phrase": new[fresh].view(np.int64), "lang": pd.Series(names, dtype=object), "words": pd.Series(texts, dtype=object)})

    named = docs.mapInPandas(name, "phrase bigint, lang string, words string")
    return named.groupBy("phrase").agg(F.min("lang").alias("lang"), F.min("words").alias("words"))


def with_texts(counts: DataFrame, shards: list[DataFrame], frequent: np.ndarray) -> DataFrame:
    """The phrases with their language and words, from the first shard where each occurs."""
    found, wanted = None, frequent
    for shard in shards:
        named = materialize(counts.join(phrase_texts(shard, wanted, frequent), "phrase"), "phrase-names")
        found = named if found is None else found.unionByName(named)
        # What shares its bit with a phrase still without a text is named again.
        wanted = bitmap_of(counts.join(found, "phrase", "left_anti"), 8 * len(frequent))
    return found.dropDuplicates(["phrase"])


def collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to five words of each language, by how much more often than chance they occur.

    A phrase found ``a`` times is cut in two where its parts, found ``l`` and
    ``r`` times among ``n`` words, explain it best; its score is
    1000 * a * n / (l * r), rounded down. Phrases that only ever occur inside a
    longer one are left out. Columns: lang, rank, phrase, a, l, r, n, score.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und")).cast("binary")
    texts = docs.select(lang.alias("lang"), utf8("text").alias("text"), F.pmod(F.monotonically_increasing_id(), F.lit(SHARDS)).alias("shard"))
    path = scratch_path(docs.sparkSession, "phrase-texts")
    texts.write.partitionBy("shard").parquet(path)
    stored = docs.sparkSession.read.schema(texts.schema).parquet(path)
    shards = [stored.where(F.col("shard") == i).select("lang", "text") for i in range(SHARDS)]
    counts, frequent = count_phrases(shards, least)
    found = with_texts(counts, shards, frequent)
    found = materialize(found.select("lang", F.split("words", " ").alias("words"), "n"), "phrases")

    total = found.where(F.col("words")[0] == "").select("lang", F.col("n").alias("total"))
    phrases = found.where(F.col("words")[0] != "").select("lang", F.array_join("words", " ").alias("phrase"), "words", "n")
    known = phrases.select("lang", "phrase", "n")
    candidates = phrases.where(F.size("words") > 1).withColumnRenamed("n", "a")

    def part(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    cut = candidates.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    cut = cut.select("lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("left"), part(F.col("cut") + 1, F.size("words") - F.col("cut")).alias("right"))
    cut = cut.join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cut = cut.join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    # One row per language, so this side is small.
    cut = cut.join(F.broadcast(total.withColumnRenamed("total", "n")), "lang")
    wide = {c: f"cast({c} AS decimal(19,0))" for c in "alrn"}
    score = F.expr(f"(1000 * {wide['a']} * {wide['n']}) div ({wide['l']} * {wide['r']})")
    best = cut.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))

    # The parts of a phrase that are phrases themselves: 2 words or more, and shorter than the whole.
    inner = candidates.where(F.size("words") > 2).select("lang", "words", "a", F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("size"))
    inner = inner.select("lang", "words", "a", "size", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)).alias("start"))
    around = inner.groupBy("lang", part(F.col("start"), F.col("size")).alias("phrase")).agg(F.max("a").alias("around"))
    left = best.join(around, ["lang", "phrase"], "left").where("around IS NULL OR around < a")

    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = left.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score")
