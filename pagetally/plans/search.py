"""Helping readers to find pages: titles for the first characters typed and for mistyped titles, and related search terms."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from pagetally.functions.text import title_terms
from pagetally.operators.ranking import top_k_per_group
from pagetally.plans.pages import page_totals
from pagetally.schema import PROJECT, TITLE

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: From so many characters on, a title's slips are looked for by blocks.
LONG = 64


def title_suggestions(records: DataFrame, k: int = 5, longest: int = 10) -> DataFrame:
    """Per project and typed prefix, the ``k`` most viewed titles that begin with it.

    Prefixes are the first 1 to ``longest`` characters of a title with A-Z in
    lower case. Each task keeps its best ``k`` titles per prefix before anything
    is shuffled, so a prefix that most titles share is no burden.
    """
    start = F.translate(F.substring(TITLE, 1, longest), UPPER, LOWER)
    lengths = F.when(F.char_length(TITLE) > 0, F.sequence(F.lit(1), F.least(F.char_length(TITLE), F.lit(longest))))
    typed = page_totals(records).select(PROJECT, TITLE, "total_hits", start.alias("start"), F.explode(lengths).alias("length"))
    typed = typed.withColumn("prefix", F.substring("start", F.lit(1), F.col("length")))
    best = top_k_per_group(typed, [PROJECT, "prefix"], [F.desc("total_hits"), F.asc(TITLE)], k)
    return best.select(PROJECT, "prefix", F.col("rank").cast("int").alias("rank"), TITLE, "total_hits")


def slip_keys(title: str) -> Column:
    """Hashes of a title and of what is left when one of its characters goes.

    Titles one slip apart have one in common. Of a title of LONG characters or
    more, blocks go instead of characters, so it has about 30 to 60 keys however
    long it is: what stays is a start and an end that are whole blocks, one block
    fewer than surely fit into what two titles share on both sides of a slip.
    Block and number of blocks follow from the length; as a slip can add a
    character, those of the next length count too. The hash is a polynomial
    modulo 2**64, so every key follows from sums over the title's characters.
    """
    base, long = 0x9E3779B97F4A7C15, LONG
    back = pow(base, -1, 1 << 64)

    # Defined here, the function travels to the executors by value: they need not have this package.
    @F.pandas_udf(ArrayType(LongType()))
    def keys(titles: pd.Series) -> pd.Series:
        powers = np.cumprod(np.full(titles.str.len().max(), base, dtype=np.uint64), dtype=np.uint64)

        def of_one(text: str) -> np.ndarray:
            letters = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64) + np.uint64(1)
            upto = np.append(np.uint64(0), np.cumsum(letters * powers[: len(letters)], dtype=np.uint64))
            without = lambda starts, gap: upto[starts] + (upto[-1] - upto[starts + gap]) * np.uint64(pow(back, gap, 1 << 64))
            found = [upto[-1:]]
            if len(letters) <= long:
                found.append(without(np.arange(len(letters)), 1))
            if len(letters) >= long:
                for length in (len(letters), len(letters) + 1):
                    block = max(length // 32, 1)
                    blocks = (length - 2) // block - 1
                    found.append(without(np.arange(blocks + 1) * block, len(letters) - blocks * block))
            return np.unique(np.concatenate(found).view(np.int64))

        return titles.map(of_one)

    return keys(title)


def one_slip_apart(a: str, b: str) -> Column:
    """Whether one character is missing, added or replaced, or two neighbours are swapped; takes linear time."""

    @F.pandas_udf("boolean")
    def apart(a: pd.Series, b: pd.Series) -> pd.Series:
        def of_two(x: str, y: str) -> bool:
            if abs(len(x) - len(y)) > 1:
                return False
            i = next((i for i, (c, d) in enumerate(zip(x, y)) if c != d), min(len(x), len(y)))
            if len(x) != len(y):
                return x[i + 1 :] == y[i:] if len(x) > len(y) else x[i:] == y[i + 1 :]
            return i < len(x) and (x[i + 1 :] == y[i + 1 :] or (x[i : i + 2] == y[i : i + 2][::-1] and x[i + 2 :] == y[i + 2 :]))

        return pd.Series([of_two(x, y) for x, y in zip(a, b)], dtype=bool)

    return apart(a, b)


def near_titles(typed: DataFrame, titles: DataFrame) -> DataFrame:
    """Pairs (typed_title, page_title) of texts that are equal or one slip apart; both inputs have one column of distinct texts."""
    typed, titles = typed.withColumn("typed_id", F.xxhash64("typed_title")), titles.withColumn("title_id", F.xxhash64(TITLE))
    # Numbers stand for the texts while keys are compared: a text would be copied once per key.
    asked = typed.select("typed_id", F.explode(slip_keys("typed_title")).alias("key"))
    offered = titles.select("title_id", F.explode(slip_keys(TITLE)).alias("key"))
    pairs = asked.join(offered, "key").select("typed_id", "title_id").distinct()
    pairs = pairs.join(typed, "typed_id").join(titles, "title_id").select("typed_title", TITLE)
    return pairs.where((F.col("typed_title") == F.col(TITLE)) | one_slip_apart("typed_title", TITLE))


def title_corrections(requests: DataFrame, records: DataFrame) -> DataFrame:
    """The page most likely meant by each mistyped title: the most viewed title one slip away.

    ``requests`` has project_code and typed_title. Titles of the project's
    pages and titles without a page one slip away are left out; repeats count
    once. ``candidates`` is the number of pages one slip away; ties go to the
    smallest title. Case and accents matter.

    Texts are compared once, however many projects have them.
    """
    near = near_titles(requests.select("typed_title").dropna().distinct(), records.select(TITLE).dropna().distinct())
    offers = page_totals(records).join(near, TITLE)
    # Of a typed title that is a page itself, that page is among the offers.
    best = F.min(F.struct((-F.col("total_hits")).alias("less"), TITLE)).alias("best")
    best = offers.groupBy(PROJECT, "typed_title").agg(best, F.count("*").alias("candidates"), F.max(F.col("typed_title") == F.col(TITLE)).alias("is_page"))
    asked = best.where("not is_page").join(requests.select(PROJECT, "typed_title"), [PROJECT, "typed_title"], "left_semi")
    return asked.select(PROJECT, "typed_title", f"best.{TITLE}", (-F.col("best.less")).cast("decimal(38,0)").alias("total_hits"), "candidates")


def related_terms(records: DataFrame, k: int = 5, least: int = 2) -> DataFrame:
    """Per title term, the ``k`` terms whose titles are most nearly the same ones.

    ``likeness`` is the share of titles with both terms among those with either.
    A title counts once, however many records and projects have it, so a page
    that is logged every hour weighs no more than others. Terms that share fewer
    than ``least`` titles are unrelated. Ties go to the smaller term.
    """
    titles = records.select(TITLE).distinct().select(F.array_distinct(title_terms(TITLE)).alias("terms"))
    titles_with = titles.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    pairs = titles.select("terms", F.explode("terms").alias("a")).select("a", F.explode("terms").alias("b")).where("a < b")
    shared = pairs.groupBy("a", "b").agg(F.count("*").alias("shared_titles")).where(F.col("shared_titles") >= least)
    shared = shared.join(titles_with.toDF("a", "n_a"), "a").join(titles_with.toDF("b", "n_b"), "b")
    either_way = F.inline(F.array(*(F.struct(F.col(x).alias("term"), F.col(y).alias("related_term")) for x, y in ("ab", "ba"))))
    likeness = F.col("shared_titles") / (F.col("n_a") + F.col("n_b") - F.col("shared_titles"))
    related = shared.select(either_way, "shared_titles", likeness.alias("likeness"))
    best = top_k_per_group(related, ["term"], [F.desc("likeness"), F.asc("related_term")], k)
    return best.select("term", F.col("rank").cast("int").alias("rank"), "related_term", "shared_titles", "likeness")
