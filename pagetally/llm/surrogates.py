"""Replacing personal data and secrets by consistent surrogates.

Each detected entity gets a replacement of its own type and format, derived from
a secret key, so the same entity has the same replacement everywhere and nobody
without the key can tell which entity it stands for. The distinct entities are
checked for collisions: two entities never share a replacement, and no
replacement is an entity that the texts mention.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetally.llm.tables import documents, kept

#: Given names by gender and script; a name is replaced by another of its list.
NAMES = (
    "Alice Anna Barbara Carol Caroline Clara Elizabeth Emily Emma Hannah Helen Jane Jennifer Julia Laura Linda Lucy Maria Mary Nancy Olivia Patricia Rachel Sarah Sophie Susan",
    "Adam Andrew Anthony Benjamin Brian Charles Christopher Daniel David Edward George Henry James John Joseph Kevin Michael Oliver Patrick Paul Peter Richard Robert Steven Thomas William",
    "Анна Вера Галина Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    "Александр Алексей Андрей Борис Владимир Дмитрий Иван Михаил Николай Павел Сергей Юрий",
)

GIVEN = "|".join(n for group in NAMES for n in group.split())
TITLES = "Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Señor|Señora|Monsieur|Madame|Господин|Госпожа"
CAPITALISED = r"\p{Lu}[\p{L}\p{M}'’-]{1,40}"

KEYWORD = "(?i:password|passwd|secret|api_key|token)"

#: One pattern for each type; the first that fits decides. The replaced part is what the pattern matches.
#: Only secrets have a group: alone, they may look like something else.
PATTERNS = {
    "email": r"(?<![\w.%+-])[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){0,8}\.[A-Za-z]{2,24}",
    "address": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d]|\.\d)",
    "phone": r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?[ .-]?\d{3}[ .-]?\d{2,4}(?!\d)|(?<![\d(])\(?\d{3}\)?[ .-]\d{3}[.-]\d{4}(?!\d)",
    "card": r"(?<![\d.])\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{1,7}(?!\d)",
    "access_key": r"(?<![A-Za-z0-9])(?:AKIA|ASIA)[A-Z0-9]{16}(?![A-Za-z0-9])",
    "secret": rf"(?<=[=: \"'])(?=[^\s\"'])(?<={KEYWORD} ?[=:] ?[\"']?)([^\s\"']{{6,}}+)",
    "name": rf"(?<!\p{{L}})(?:{GIVEN})(?!\p{{L}})",
    # Up to two capitalised words after a title or a listed given name.
    "surname": rf"(?<= )(?=\p{{Lu}})(?<=(?<!\p{{L}})(?:(?:{TITLES})\.?|{GIVEN}) (?:{CAPITALISED} )?){CAPITALISED}(?<!['’-])",
}
ENTITY = "|".join(PATTERNS.values())

HEX = "0123456789abcdef"


def kind_of(entity: Column) -> Column:
    """The first type whose pattern matches the whole of a found entity; most secrets match none."""
    # Alone, a surname has no title or given name before it.
    found = F.when(entity.rlike(rf"\A{CAPITALISED}\z"), "surname").otherwise("secret")
    for kind in reversed([k for k in PATTERNS if k not in ("secret", "surname")]):
        found = F.when(entity.rlike(rf"\A(?:{PATTERNS[kind]})\z"), kind).otherwise(found)
    return found


def identity_of(kind: Column, entity: Column) -> Column:
    """What two spellings of one entity have in common."""
    digits = F.regexp_replace(entity, r"[^0-9]", "")
    return F.when(kind == "email", F.lower(entity)).when(kind.isin("phone", "card"), digits).otherwise(entity)


def surrogate(kind: Column, identity: Column, attempt: Column, key: str) -> Column:
    """A replacement of the same type: digits for digits, Latin letters for letters of any script.

    Surnames in Cyrillic letters get a surname in Cyrillic letters.

    Later attempts add letters to mail names and secrets, as few of their form may exist (``a@``, ``*****``).
    """
    seed = F.concat_ws("\x1f", F.lit(key), kind, identity, attempt.cast("string"))
    noise = F.concat(*(F.sha2(F.concat(seed, F.lit(str(i))), 256) for i in range(4)))
    digits, letters = F.translate(noise, HEX, "0123456789270583"), F.translate(noise, HEX, "bcdfghjklmnprstv")

    def same_shape(text: Column) -> Column:
        def one(c: Column, i: Column) -> Column:
            at = F.pmod(i, F.lit(256)) + 1
            letter = F.substring(letters, at, F.lit(1))
            return F.when(c.rlike(r"\p{Nd}"), F.substring(digits, at, F.lit(1))).when(c.rlike(r"\p{Lu}"), F.upper(letter)).when(c.rlike(r"[\p{L}\p{M}]"), letter).otherwise(c)

        return F.array_join(F.transform(F.split(text, ""), one), "")

    # Consonants and vowels in turn.
    cyrillic = identity.rlike(r"\p{IsCyrillic}")
    in_script = lambda latin, other: F.when(cyrillic, F.translate(noise, HEX, other)).otherwise(F.translate(noise, HEX, latin))
    consonants, vowels = in_script("bdfgklmnprstvwzh", "бдфгклмнпрствжзх"), in_script("aeiouaeiouaeioua", "аеиоуаеиоуаеиоуа")
    spoken = F.initcap(F.concat(*(F.substring(x, 2 * i + j, 1) for i in range(1, 5) for j, x in enumerate((consonants, vowels))), F.right(consonants, attempt)))
    octets = [(F.conv(F.substring(noise, 2 * i + 1, 2), 16, 10)) for i in range(3)]
    more = F.right(letters, 2 * attempt)
    return (
        # example.org and 240.0.0.0/4 belong to nobody.
        F.when(kind == "email", F.concat(same_shape(F.substring_index(identity, "@", 1)), more, F.lit("@example.org")))
        .when(kind == "address", F.concat_ws(".", 240 + F.conv(F.substring(noise, 7, 1), 16, 10).cast("int"), *octets))
        .when(kind == "surname", spoken)
        .when(kind == "secret", F.concat(same_shape(identity), more))
        .when(kind == "access_key", F.concat(F.substring(identity, 1, 4), same_shape(F.substring(identity, 5, 16))))
        .otherwise(same_shape(identity))
    )


def other_names(key: str) -> dict[str, str]:
    """For each name the next one of its list in an order that the key decides."""
    found = {}
    for group in NAMES:
        order = sorted(group.split(), key=lambda n: hashlib.sha256(f"{key}\x1f{n}".encode()).digest())
        found |= dict(zip(order, order[1:] + order[:1]))
    return found


def replacements(entities: DataFrame, key: str) -> DataFrame:
    """``entities`` (kind, identity), distinct, with a surrogate for each, all different."""
    mentioned = entities.select("kind", F.col("identity").alias("surrogate"))
    found = kept(entities.withColumn("attempt", F.lit(0)).withColumn("surrogate", surrogate(F.col("kind"), F.col("identity"), F.lit(0), key)), "surrogates")
    while True:
        # The first entity of those that share a surrogate keeps it.
        owners = found.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "identity"))["identity"].alias("owner"), F.count("*").alias("n"))
        taken = owners.where("n > 1").select("kind", "surrogate", "owner").union(mentioned.join(found, ["kind", "surrogate"], "left_semi").withColumn("owner", F.lit(None).cast("string")))
        taken = taken.groupBy("kind", "surrogate").agg(F.max(F.col("owner").isNull()).alias("real"), F.max("owner").alias("owner"))
        clash = found.join(taken, ["kind", "surrogate"]).where(F.col("real") | (F.col("identity") != F.col("owner"))).select("kind", "identity")
        clash = kept(clash, "collisions")
        if clash.isEmpty():
            return found.select("kind", "identity", "surrogate")
        again = found.join(clash.withColumn("again", F.lit(1)), ["kind", "identity"], "left").withColumn("attempt", F.col("attempt") + F.coalesce("again", F.lit(0)))
        renewed = F.when(F.col("again") == 1, surrogate(F.col("kind"), F.col("identity"), F.col("attempt"), key)).otherwise(F.col("surrogate"))
        found = kept(again.select("kind", "identity", "attempt", renewed.alias("surrogate")), "surrogates")


def in_format(entity: Column, kind: Column, value: Column) -> Column:
    """The surrogate digits of a phone or card number, set as the entity's own digits are."""
    count = lambda i: F.length(F.regexp_replace(F.substring(entity, F.lit(1), i + 1), "[^0-9]", ""))
    spread = F.array_join(F.transform(F.split(entity, ""), lambda c, i: F.when(c.rlike("[0-9]"), F.substring(value, count(i), F.lit(1))).otherwise(c)), "")
    return F.when(kind.isin("phone", "card"), spread).otherwise(value)


def without_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in place of entities, and their number in ``replaced``.

    Needs doc_id and text; all other columns stay as they are. Null and empty
    texts stay too. Rows that repeat a doc_id are treated each by its own text.
    A column ``replaced`` of the input gives way to the new one.
    """
    columns = [c for c in docs.columns if c != "replaced"]
    # The document travels as one value, so that none of its columns is taken for a column of the search.
    docs = docs.select("doc_id", "text", F.struct(*(F.col(c) for c in columns if c != "text")).alias("own"))
    mark = F.xxhash64("doc_id", "text")
    spans = F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))
    found = docs.select("doc_id", "text", mark.alias("mark"), spans.alias("spans")).where(F.size("spans") > 0)
    # Which of the matches are secrets matters only where one of them looks like a name.
    unclear = F.exists("spans", lambda span: span.rlike(rf"\A{CAPITALISED}\z")) & F.col("text").rlike(KEYWORD)
    secrets = F.when(unclear, F.regexp_extract_all("text", F.lit(ENTITY), F.lit(1)))
    found = kept(found.select("doc_id", "mark", "spans", secrets.alias("secrets")).distinct(), "entities")
    spoken = found.select("doc_id", "mark", "secrets", F.posexplode("spans").alias("at", "entity"))
    spoken = spoken.select("doc_id", "mark", "at", "entity", F.coalesce(F.get("secrets", F.col("at")) != "", F.lit(False)).alias("hidden"))
    kind = F.when(F.col("hidden"), "secret").otherwise(kind_of(F.col("entity")))
    spellings = spoken.select("entity", "hidden").distinct().withColumn("kind", kind).withColumn("identity", identity_of(F.col("kind"), F.col("entity")))
    spellings = kept(spellings, "spellings")
    values = replacements(spellings.where("kind <> 'name'").select("kind", "identity").distinct(), key)
    names = F.create_map(*(F.lit(x) for pair in other_names(key).items() for x in pair))
    given = F.when(F.col("kind") == "name", names[F.col("entity")]).otherwise(in_format(F.col("entity"), F.col("kind"), F.col("surrogate")))
    spellings = kept(spellings.join(values, ["kind", "identity"], "left").select("entity", "hidden", given.alias("given")), "spellings")

    lists = spoken.join(spellings, ["entity", "hidden"]).groupBy("doc_id", "mark").agg(F.transform(F.sort_array(F.collect_list(F.struct("at", "given"))), lambda x: x["given"]).alias("given"))
    lists = lists.select(F.col("doc_id").alias("found_id"), F.col("mark").alias("found_mark"), "given")
    joined = docs.join(lists, F.col("doc_id").eqNullSafe(F.col("found_id")) & (mark == F.col("found_mark")), "left")
    between = F.split("text", ENTITY, -1)
    text = F.array_join(F.zip_with(between, "given", lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    return joined.select(*(F.when(F.col("given").isNull(), F.col("text")).otherwise(text).alias("text") if c == "text" else F.col("own")[c].alias(c) for c in columns), F.greatest(F.size("given"), F.lit(0)).alias("replaced"))


def anonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with surrogates; the key comes from the setting ``spark.pagetally.surrogateKey``.

    Without the setting, a key that everybody can read here is used: set one
    before the result leaves the cluster.
    """
    return without_personal_data(documents(spark, data_dir), spark.conf.get("spark.pagetally.surrogateKey", "pagetally"))
