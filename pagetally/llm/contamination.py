"""Finding benchmark questions in documents, also with numbers and names changed.

Texts become sequences of tokens in which numbers, units and names are typed
placeholders (slots). Windows of tokens from the benchmark are looked up in all
documents. A fixed-size table of hash bits, the same size for any benchmark,
lets a scan of the documents drop nearly all other windows; the rest meet the
benchmark's windows in a hash join. Each document is then laid beside the
questions it shares a window with, word by word. A match counts if its slots are
filled consistently: one benchmark value always became the same value in the
document, and different values stayed different.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.llm.hashbits import hash_bits, in_table, likely_rows
from pagetally.llm.shingles import Words, mixed, shingle_hashes, split_words, word_hashes
from pagetally.llm.tables import documents, kept
from pagetally.sources.tables import read_table

#: Words of a question that a document must hold, in place, to count.
LEAST_WORDS = 13
#: So many words cut at one place have a part at least this long.
WINDOW = (LEAST_WORDS + 1) // 2
#: Words that may be put in or left out between two parts of one copy.
GAP = 8
#: Words in a row that count as such a part.
SHORTEST = 3
#: Questions that a document is compared with at a time.
ASKED = 64

NUMBER_WORDS = "two three four five six seven eight nine ten eleven twelve twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million dozen"
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers kilometre kilometres "
    "mg g kg gram grams kilogram kilograms ounce ounces pound pounds ton tons ml l liter liters litre litres gallon gallons "
    "s sec second seconds min minute minutes h hour hours day days week weeks month months year years "
    "mph kmh percent degrees dollar dollars euro euros cent cents usd eur"
)

LETTER = np.zeros(256, dtype=bool)
LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
DIGIT = np.zeros(256, dtype=bool)
DIGIT[48:58] = True
CAPITAL = np.array([chr(c).isupper() for c in range(1 << 11)])
SENTENCE_END = np.zeros(256, dtype=bool)
SENTENCE_END[[ord(c) for c in ".!?:;"]] = True


#: Kinds of tokens besides plain words (0). A capitalised word that opens a sentence may be a name.
NUMBER, UNIT, NAME, OPENING = 1, 2, 3, 4


class Tokens(NamedTuple):
    """The tokens of one text."""

    own: np.ndarray  # hashes of the words
    kind: np.ndarray  # 0 for a plain word


def hashes_of(words: str) -> np.ndarray:
    return word_hashes(next(split_words(pa.array([words]))))


def folded(texts: pa.Array) -> Words:
    """The words of all ``texts`` without difference of case in any script, as one row."""
    return next(split_words(pa.array([" ".join(text.casefold() for text in texts.to_pylist() if text)])))


def kept_bytes(data: np.ndarray) -> np.ndarray:
    """Marks letters and digits."""
    keep = LETTER[data] | DIGIT[data]
    # Typographic quotes and dashes are three bytes that begin with E2 80.
    marks = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80)) if len(data) > 2 else np.zeros(0, dtype=int)
    for i in range(3):
        keep[marks + i] = False
    return keep


def canonical(words: Words, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per token: its word (of ``words``), its own hash, its kind.

    Punctuation is no part of a token, and words of punctuation alone are none.
    """
    data, starts, ends = words.data, words.starts, words.ends
    keep = kept_bytes(data)
    seen = np.concatenate([[0], np.cumsum(keep)])
    tokens = np.flatnonzero(seen[ends] > seen[starts])
    if not len(tokens):
        return tokens, np.zeros(0, np.uint64), np.zeros(0, np.int64)
    plain = folded(texts)
    own = word_hashes(plain, kept_bytes(plain.data))[tokens]
    first = np.flatnonzero(keep)[seen[starts[tokens]]]
    number = DIGIT[data[first]] | np.isin(own, hashes_of(NUMBER_WORDS))
    after_number = np.concatenate([[False], number[:-1] & (np.diff(tokens) == 1)])
    unit = after_number & np.isin(own, hashes_of(UNITS))

    # Letters of two bytes (110xxxxx 10xxxxxx) cover Latin, Greek and Cyrillic.
    two = (data[:-1] >= 0xC2) & (data[:-1] <= 0xDF)
    wide = two & CAPITAL[((data[:-1] & 0x1F).astype(np.int64) << 6) | (data[1:] & 0x3F)]
    capital = ((data >= 65) & (data <= 90)) | np.concatenate([wide, [False]])
    capitals = np.concatenate([[0], np.cumsum(capital)])
    lines = np.concatenate([[0], np.cumsum(data == 10)])
    before = np.maximum(tokens - 1, 0)
    opens = SENTENCE_END[data[ends[before] - 1]] | (lines[starts[tokens]] > lines[ends[before]]) | np.isin(tokens, words.rows)
    lone = capitals[ends[tokens]] - capitals[starts[tokens]] == 1
    name = capital[first] & lone & (ends[tokens] - first > 2) & ~number
    return tokens, own, np.select([number, unit, name & ~opens, name], [NUMBER, UNIT, NAME, OPENING], 0)


def fits(asked: np.ndarray, given: np.ndarray) -> np.ndarray:
    """Whether words of the kinds ``given`` can fill slots of the kinds ``asked``."""
    return (asked > 0) & (asked < OPENING) & ((asked == given) | ((asked == NAME) & (given == OPENING)))


def tokens_of(texts: pa.Array) -> Iterator[tuple[int, Tokens]]:
    """The row number and tokens of each text that has any."""
    for words in split_words(texts):
        tokens, own, kind = canonical(words, texts.slice(words.first, words.last - words.first))
        bounds = np.searchsorted(tokens, words.rows)
        for row, (a, b) in enumerate(zip(bounds[:-1], bounds[1:]), start=words.first):
            if a < b:
                yield row, Tokens(own[a:b], kind[a:b])


def windows_of(text: Tokens, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of one text and their first tokens.

    Each window is read as its plain words, with slots for numbers and units, and
    with slots for all capitalised words too, so that a copy may differ in case or
    line breaks. A reading in which slots prevail says too little and is left out.
    """
    own, length = shingle_hashes(text.own, size), min(size, len(text.own))
    found, places, fewer = [own], [np.arange(len(own))], np.zeros(len(own), dtype=int)
    slots = np.minimum(text.kind, NAME)
    for kinds in (np.where(slots < NAME, slots, 0), slots):
        filled = np.concatenate([[0], np.cumsum(kinds > 0)])
        filled = filled[length:] - filled[:-length]
        new = np.flatnonzero((filled > fewer) & (2 * filled <= length))
        if len(new):
            found.append(shingle_hashes(np.where(kinds > 0, mixed(kinds.astype(np.uint64)), text.own), size)[new])
            places.append(new)
        fewer = filled
    return np.concatenate(found), np.concatenate(places)


def with_names(item: Tokens, names: np.ndarray) -> Tokens:
    """``item`` with words that open a sentence taken as names if it has them as such or ``names`` holds them, else as plain words."""
    opening = item.kind == OPENING
    named = np.isin(item.own, item.own[item.kind == NAME]) | np.isin(item.own, names)
    return Tokens(item.own, np.where(opening, np.where(named, NAME, 0), item.kind))


def windows(df: DataFrame, size: int, table: np.ndarray | None = None) -> DataFrame:
    """Distinct windows of the texts in ``df`` (id long, text): id, window. With ``table``, only those whose bit is set in it."""
    known = df.sparkSession.sparkContext.broadcast(table) if table is not None else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in tokens_of(batch["text"]):
                found = windows_of(text, size)[0]
                found = np.unique(found[in_table(known.value, found)] if known else found)
                if len(found):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), batch["id"][row].as_py())), pa.array(found.view(np.int64))], names=["id", "window"])

    return df.where("id is not null").mapInArrow(run, "id long, window long")


def questions(benchmark: DataFrame) -> DataFrame:
    """The tokens of each text in ``benchmark`` (id long, text): item_id, own, kind."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in tokens_of(batch["text"]):
                values = [pa.array([x], pa.list_(pa.int64())) for x in (text.own.view(np.int64), text.kind.astype(np.int64))]
                yield pa.RecordBatch.from_arrays([batch["id"].slice(row, 1), *values], names=["item_id", "own", "kind"])

    return benchmark.where("id is not null").mapInArrow(run, "item_id long, own array<long>, kind array<long>").distinct()


class Run(NamedTuple):
    """Words of a question that follow each other in a document too, slots perhaps with other values."""

    item_at: int
    at: int
    size: int


def runs_at(shift: int, item: Tokens, doc: Tokens) -> Iterator[Run]:
    """Runs of SHORTEST words or more whose places in the two texts differ by ``shift``."""
    first, last = max(0, -shift), min(len(item.own), len(doc.own) - shift)
    same = item.own[first:last] == doc.own[first + shift : last + shift]
    filled = same | fits(item.kind[first:last], doc.kind[first + shift : last + shift])

    def stretches(marked: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.diff(np.concatenate([[0], marked.astype(np.int8), [0]]))).reshape(-1, 2)

    for a, b in stretches(filled):
        # Where changed slots prevail, only the unchanged words say something.
        parts = [(a, b)] if 2 * same[a:b].sum() >= b - a else a + stretches(same[a:b])
        yield from (Run(int(first + i), int(first + shift + i), int(j - i)) for i, j in parts if j - i >= min(SHORTEST, len(item.own)))


def best_place(item: Tokens, doc: Tokens, shifts: np.ndarray, size: int, least: int) -> tuple[int, int, bool] | None:
    """Where most words of a question stand with consistent slots: matched words, first word, whether reworded.

    Runs make up one place if they have the same order in both texts, at most
    GAP words were put in or left out between one and the next, and one of them
    fills a window. A run shorter than a window must also lie within GAP words of
    the next. Where two overlap, the later one counts from the end of the earlier.
    """
    near = np.unique(shifts[:, None] + np.arange(-GAP, GAP + 1))
    runs = sorted(run for shift in near for run in runs_at(int(shift), item, doc))
    if not runs:
        return None
    item_starts, starts, sizes = np.array(runs).T
    moved, window = starts - item_starts, min(size, len(item.own))
    total, before, cut = sizes.copy(), np.full(len(runs), -1), np.zeros(len(runs), dtype=int)
    for k in range(1, len(runs)):
        item_gap, gap = item_starts[k] - item_starts[:k] - sizes[:k], starts[k] - starts[:k] - sizes[:k]
        over = np.maximum(-np.minimum(item_gap, gap), 0)
        close = (np.abs(moved[:k] - moved[k]) <= GAP) & ((np.minimum(sizes[:k], sizes[k]) >= window) | (np.maximum(item_gap, gap) <= GAP))
        joined = np.where(close & (over < sizes[k]), total[:k] + sizes[k] - over, 0)
        j = int(joined.argmax())
        if joined[j] > total[k]:
            total[k], before[k], cut[k] = joined[j], j, over[j]
    best, used = None, np.zeros(len(runs), dtype=bool)
    for k in np.argsort(-total, kind="stable"):
        if total[k] < max(least, best[0] if best else 0):
            break
        chain = []
        while k >= 0 and not used[k]:
            chain.append(k)
            used[k] = True
            k = before[k]
        if not chain or sizes[chain].max() < window:
            continue
        cuts = [*cut[chain[:-1]], 0]
        words = np.concatenate([np.arange(item_starts[i] + c, item_starts[i] + sizes[i]) for i, c in zip(chain, cuts)])
        places = np.concatenate([np.arange(starts[i] + c, starts[i] + sizes[i]) for i, c in zip(chain, cuts)])
        slot = item.kind[words] > 0
        fills = np.unique(np.stack([item.own[words[slot]], doc.own[places[slot]]]), axis=1)
        if len(words) >= least and fills.shape[1] == len(np.unique(fills[0])) == len(np.unique(fills[1])):
            place = len(words), int(places.min()), bool((fills[0] != fills[1]).any())
            best = max(best or place, place, key=lambda p: (p[0], -p[1]))
    return best


def contaminated(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW, least_words: int = LEAST_WORDS) -> DataFrame:
    """Documents that hold a benchmark question: doc_id, item_id, matched_words, item_words, at_word, reworded.

    One row per document and question, for the place where most of it stands. A
    question counts as held if the document repeats ``least_words`` of its words
    (all, if it has fewer) in the same order, ``size`` of them without a break,
    with few words put in or left out between the parts and with consistently
    filled slots; ``reworded`` says that slots have other values. A text shorter
    than a window matches only a text of the same few words. Null and empty texts
    and rows without an id match nothing. Repeated rows give one result. Other
    columns are ignored.
    """
    benchmark = benchmark.select(F.col("item_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    docs = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    items = kept(windows(benchmark, size), "benchmark-windows")
    found = windows(docs, size, hash_bits(items.select("window"))).withColumnRenamed("id", "doc_id")
    pairs = kept(found.join(items.withColumnRenamed("id", "item_id"), "window").select("doc_id", "item_id").distinct(), "candidates")
    asked_items = kept(questions(benchmark), "questions")
    # Words that the benchmark writes as names within sentences, and nowhere as plain words.
    spoken = asked_items.select(F.explode(F.arrays_zip("own", "kind")).alias("word")).groupBy("word.own").agg(F.max(F.col("word.kind") == NAME).alias("name"), F.min("word.kind").alias("least"))
    listed = spoken.where(F.col("name") & (F.col("least") > 0)).select(F.col("own").alias("word"))
    opening = asked_items.select("item_id", F.explode(F.arrays_zip("own", "kind")).alias("token")).where(F.col("token.kind") == OPENING).select("item_id", F.col("token.own").alias("word"))
    names = opening.join(listed, "word").groupBy("item_id").agg(F.collect_set("word").alias("names"))
    asked_items = kept(asked_items.join(names, "item_id", "left").withColumn("names", F.coalesce("names", F.array().cast("array<long>"))), "questions")
    # A stock phrase may lead to any number of questions: each row takes about ASKED of them.
    shares = pairs.groupBy("doc_id").agg(F.ceil(F.count("*") / ASKED).alias("rows"))
    dealt = pairs.join(shares, "doc_id").withColumn("part", F.pmod(F.xxhash64("item_id"), F.col("rows")))
    asked = dealt.join(asked_items, "item_id").groupBy(F.col("doc_id").alias("id"), "part").agg(F.collect_list(F.struct("item_id", "own", "kind", "names")).alias("asked"))
    texts = likely_rows(docs, "id", pairs.select("doc_id")).join(asked, "id").select("id", "text", "asked")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, doc in tokens_of(batch["text"]):
                hashes, at = windows_of(doc, size)
                order = np.argsort(hashes, kind="stable")
                hashes, at = hashes[order], at[order]
                for asked in batch["asked"][row].values:
                    own, kind, names = (asked[name].values.to_numpy() for name in ("own", "kind", "names"))
                    item = Tokens(own.view(np.uint64), kind)
                    wanted, item_at = windows_of(item, size)
                    low, high = np.searchsorted(hashes, wanted, "left"), np.searchsorted(hashes, wanted, "right")
                    shifts = [np.unique(at[a:b] - i) for a, b, i in zip(low, high, item_at) if a < b]
                    least = min(least_words, len(own))
                    place = best_place(with_names(item, names.view(np.uint64)), doc, np.unique(np.concatenate(shifts)), size, least) if shifts else None
                    if place:
                        rows.append((batch["id"][row].as_py(), asked["item_id"].as_py(), place[0], len(own), *place[1:]))
            if rows:
                names = ["doc_id", "item_id", "matched_words", "item_words", "at_word", "reworded"]
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names=names)

    held = texts.mapInArrow(run, "doc_id long, item_id long, matched_words long, item_words long, at_word long, reworded boolean")
    best = held.groupBy("doc_id", "item_id").agg(F.max(F.struct("matched_words", -F.col("at_word"), "item_words", "at_word", "reworded")).alias("best"))
    return best.select("doc_id", "item_id", "best.matched_words", "best.item_words", "best.at_word", "best.reworded")


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark questions found in all documents."""
    return contaminated(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark question."""
    leaks = contaminated(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)
