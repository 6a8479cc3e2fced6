"""Replacement of personal data by keyed surrogates, with DataFrame functions only.

Every distinct entity of the corpus gets one surrogate of its own kind: an e-mail
address stays an address, a card number keeps its length and check digit, a name
keeps its script and gender, and punctuation stays. The same entity is replaced
alike everywhere. Two entities never share a surrogate, and none equals an entity
of the corpus: surrogates that clash are drawn again until no clash is left.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import work_dir

# Titles before a name, by gender.
MALE_TITLES = "Mr|Herr|Señor|Sr|Monsieur|Г-н|Господин"
FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Señora|Sra|Madame|Mme|Г-жа|Госпожа"
# Words that announce a credential, in any case and behind any prefix ("DB_PASSWORD", "accessToken").
SECRETS = r"(?i:password|passwd|pwd|secret|token|api[_ -]?key)"
CREDENTIAL = rf"(?:{SECRETS}[\"']?[ \t]*\s?[=:][ \t]*\s?[\"']?)"
# Phone numbers: three, three and four digits; with a country code, any grouping; with a leading 0, the common ones.
PHONES = [
    r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)",
    r"(?<![\w+])(?:\+|00(?=[1-9]\d{0,2}[ .-]))\d(?:[ ./()-]{0,3}\d){6,13}\d(?!\w)",
    r"(?<![\w.+-])(?:\(0\d{1,4}\) ?|0\d{1,4}[ /-])\d{3,4}[ -]?\d{3,4}(?![\w-])",
    r"(?<![\w.+-])0\d(?:[ .-]\d\d){4}(?![\w-])",
]
KINDS = {
    "email": r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "credential": rf"\bAKIA[0-9A-Z]{{16}}\b|{CREDENTIAL}[^\s\"]{{8,}}?(?='?(?:[\s\"]|$))",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d)",
    "phone": "|".join(PHONES),
    "card": r"(?<![\w.-])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\w-])",
    "person": rf"(?<!\p{{L}})(?:{MALE_TITLES}|{FEMALE_TITLES})\.? \p{{Lu}}\p{{Ll}}+(?: \p{{Lu}}\p{{Ll}}+)?",
}
ANY = "|".join(KINDS.values())
# A text without any of these signs holds no entity.
HINT = rf"[0-9@]|{SECRETS}|{MALE_TITLES}|{FEMALE_TITLES}"
SYLLABLES = {
    "latin": "ba be bi bo da de di do fa fe fi fo ga ge ka ke ki ko la le li lo ma me mi mo na ne ni no ra re".split(),
    "cyrillic": "ба бе би бо да де ди до фа фе фи фо га ге ка ке ки ко ла ле ли ло ма ме ми мо на не ни но ра ре".split(),
}


def _byte(digest: Column, at: Column | int) -> Column:
    """Byte number ``at`` (from 0, wrapping) of a hexadecimal digest of 64 bytes."""
    place = (F.lit(at) if isinstance(at, int) else at) % 64
    return F.conv(digest.substr(place * 2 + 1, F.lit(2)), 16, 10).cast("int")


def _characters(text: Column, change) -> Column:
    """Text with ``change(character, index from 0)`` applied to every character."""
    places = F.when(F.length(text) > 0, F.sequence(F.lit(0), F.length(text) - 1)).otherwise(F.array().cast("array<int>"))
    return F.array_join(F.transform(places, lambda i: change(text.substr(i + 1, F.lit(1)), i)), "")


def _alike(text: Column, digest: Column) -> Column:
    """Text with letters and digits replaced by others of their sort."""

    def change(sign: Column, i: Column) -> Column:
        drawn = _byte(digest, i)
        return (
            F.when(sign.rlike("[a-z]"), F.char(97 + drawn % 26))
            .when(sign.rlike("[A-Z]"), F.char(65 + drawn % 26))
            .when(sign.rlike(r"\p{N}"), (drawn % 10).cast("string"))
            .when(sign.rlike(r"\p{L}"), F.char(97 + drawn % 26))
            .otherwise(sign)
        )

    return _characters(text, change)


def _hex_alike(text: Column, digest: Column) -> Column:
    """As ``_alike``, but a lower-case hexadecimal text stays one, and a text of mere punctuation becomes one."""
    as_hex = _characters(text, lambda sign, i: F.lower(F.hex((_byte(digest, i) % 16).cast("long"))))
    return F.when(text.rlike(r"^(?:[0-9a-f]+|[^\p{L}\p{N}]+)$"), as_hex).otherwise(_alike(text, digest))


def _card(digits: Column, digest: Column) -> Column:
    """Card number with the same first digit and length, and a right check digit."""
    body = F.concat(digits.substr(1, 1), _alike(digits.substr(F.lit(2), F.length(digits) - 2), digest))
    places = F.sequence(F.lit(1), F.length(body))

    def add(total: Column, i: Column) -> Column:
        digit = body.substr(F.length(body) - i + 1, F.lit(1)).cast("int")
        double = digit * 2
        return total + F.when(i % 2 == 0, digit).otherwise(F.when(double > 9, double - 9).otherwise(double))

    return F.concat(body, ((F.lit(10) - F.aggregate(places, F.lit(0), add) % 10) % 10).cast("string"))


def _phone(digits: Column, digest: Column, attempt: Column) -> Column:
    """Phone number with the same first digit; the exchange 555, which no subscriber has, stays."""
    fiction = (digits.substr(F.length(digits) - 6, F.lit(3)) == "555") & (attempt < 8)

    def change(sign: Column, i: Column) -> Column:
        kept = (i == 0) | (fiction & (i >= F.length(digits) - 7) & (i < F.length(digits) - 4))
        return F.when(kept, sign).otherwise((_byte(digest, i) % 10).cast("string"))

    return _characters(digits, change)


def _person(entity: Column, digest: Column, attempt: Column) -> Column:
    """Title and as many new names, in the script of the old ones; a given name ends as its gender's do."""
    cyrillic = entity.rlike(r"\p{IsCyrillic}")
    title = F.regexp_extract(entity, r"^(\S+ )", 1)
    female = entity.rlike(rf"^(?:{FEMALE_TITLES})\b")
    tables = {k: F.array(*[F.lit(s) for s in v]) for k, v in SYLLABLES.items()}

    def name(start: int, count: int) -> Column:
        syllables = F.sequence(F.lit(start), F.lit(start + count - 1) + attempt)
        parts = F.transform(syllables, lambda i: F.when(cyrillic, F.get(tables["cyrillic"], _byte(digest, i) % 32)).otherwise(F.get(tables["latin"], _byte(digest, i) % 32)))
        return F.initcap(F.array_join(parts, ""))

    ending = F.when(cyrillic, F.when(female, "на").otherwise("н")).otherwise(F.when(female, "na").otherwise("n"))
    two = F.size(F.split(entity, " ")) > 2
    return F.when(two, F.concat(title, name(0, 2), ending, F.lit(" "), name(20, 4))).otherwise(F.concat(title, name(20, 4)))


def _kind(entity: Column) -> Column:
    found = F.lit("person")
    for kind in reversed([k for k in KINDS if k != "person"]):
        found = F.when(entity.rlike(f"^(?:{KINDS[kind]})$"), kind).otherwise(found)
    return found


def _plain(entity: Column, kind: Column) -> Column:
    """What makes two spellings the same entity: digits of a number, an address without case, a credential without its label."""
    digits = F.regexp_replace(entity, r"\D", "")
    bare = F.regexp_replace(entity, f"^{CREDENTIAL}", "")
    return F.when(kind.isin("phone", "card"), digits).when(kind == "email", F.lower(entity)).when(kind == "credential", bare).otherwise(entity)


def _surrogate(plain: Column, kind: Column, attempt: Column, key: str) -> Column:
    """Surrogate of a plain entity for the given attempt."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), kind, attempt.cast("string"), plain), 512)
    user, host = F.substring_index(plain, "@", 1), F.substring_index(plain, "@", -1)
    more = F.when(attempt > 0, _characters(F.repeat(F.lit("x"), attempt), lambda _, i: F.char(97 + _byte(digest, i + 40) % 26))).otherwise("")
    reserved = host.rlike(r"(?:^|\.)example\.(?:com|org|net)$")
    address = F.concat(_alike(user, digest), more, F.lit("@"), F.when(reserved, host).otherwise(F.concat(_alike(F.substring_index(host, ".", 1), F.reverse(digest)), F.lit(".example.com"))))
    octets = [F.lit(1) + _byte(digest, 0) % 223, *(_byte(digest, i) for i in (1, 2)), F.lit(1) + _byte(digest, 3) % 254]
    label = F.regexp_extract(plain, "^(AKIA)[0-9A-Z]{16}$", 1)
    return (
        F.when(kind == "email", address)
        .when(kind == "ip", F.concat_ws(".", *[o.cast("string") for o in octets]))
        .when(kind == "phone", _phone(plain, digest, attempt))
        .when(kind == "card", _card(plain, digest))
        .when(kind == "credential", F.concat(label, _hex_alike(plain.substr(F.length(label) + 1, F.length(plain)), digest), more))
        .otherwise(_person(plain, digest, attempt))
    )


def _poured(entity: Column, digits: Column) -> Column:
    """The entity's punctuation around new digits."""

    def change(sign: Column, i: Column) -> Column:
        nth = F.length(F.regexp_replace(entity.substr(F.lit(1), i + 1), r"\D", ""))
        return F.when(sign.rlike(r"\d"), digits.substr(nth, F.lit(1))).otherwise(sign)

    return _characters(entity, change)


def assign(entities: DataFrame, key: str) -> DataFrame:
    """``entity, surrogate`` for every row of ``entities`` (column ``entity``, distinct), free of clashes."""
    spark = entities.sparkSession
    folder = work_dir(spark, "surrogates")
    kind = _kind(F.col("entity"))
    named = entities.withColumn("kind", kind).withColumn("plain", _plain(F.col("entity"), F.col("kind")))
    named.write.parquet(f"{folder}/entities")
    named = spark.read.parquet(f"{folder}/entities")
    originals = named.select("kind", "plain").distinct()
    drawn = originals.withColumn("attempt", F.lit(0))
    step = 0
    while True:
        drawn = drawn.select("kind", "plain", "attempt", _surrogate(F.col("plain"), F.col("kind"), F.col("attempt"), key).alias("new"))
        drawn.write.parquet(f"{folder}/{step}")
        drawn = spark.read.parquet(f"{folder}/{step}")
        # The earliest attempt keeps a surrogate; an original entity's own text goes to nobody.
        owners = drawn.groupBy("kind", "new").agg(F.min(F.struct("attempt", "plain")).alias("owner"), F.count("*").alias("n")).where("n > 1")
        taken = originals.select("kind", F.col("plain").alias("new"), F.lit(True).alias("taken"))
        judged = drawn.join(owners, ["kind", "new"], "left").join(taken, ["kind", "new"], "left")
        clash = F.coalesce("taken", F.lit(False)) | F.coalesce(F.col("owner.plain") != F.col("plain"), F.lit(False))
        judged = judged.select("kind", "plain", "attempt", clash.alias("clash"))
        if judged.where("clash").isEmpty():
            break
        drawn = judged.select("kind", "plain", (F.col("attempt") + F.col("clash").cast("int")).alias("attempt"))
        step += 1
    label = F.regexp_extract("entity", f"^({CREDENTIAL})", 1)
    poured = (
        F.when(F.col("kind").isin("phone", "card"), _poured(F.col("entity"), F.col("new")))
        .when(F.col("kind") == "credential", F.concat(label, F.col("new")))
        .otherwise(F.col("new"))
    )
    return named.join(drawn, ["kind", "plain"]).select("entity", poured.alias("surrogate"))


def replace_entities(docs: DataFrame, key: str | None = None) -> DataFrame:
    """Documents with every entity in ``text`` replaced, and ``n_replaced``, their number.

    All columns stay. Without ``key``, a new one is drawn, so that surrogates of
    different runs can't be linked; whoever has the key can test guesses, so keep it
    secret. A null text stays null, with nothing replaced. An input column named
    ``n_replaced`` is overwritten.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "entities")
    key = key or secrets.token_hex(32)
    row = [F.xxhash64(*[c for c in ("doc_id", "text") if c in docs.columns]).alias("row_a"), F.hash("text").alias("row_b")]
    found = F.when(F.col("text").rlike(HINT), F.regexp_extract_all("text", F.lit(ANY), F.lit(0)))
    docs.select(*row, F.posexplode(found).alias("place", "entity")).distinct().write.parquet(folder)
    places = spark.read.parquet(folder)
    surrogates = assign(places.select("entity").distinct(), key)
    lists = places.join(surrogates, "entity").groupBy("row_a", "row_b").agg(F.array_sort(F.collect_list(F.struct("place", "surrogate"))).alias("new_"))
    own = [F.col(f"`{c}`") for c in docs.columns if c != "n_replaced"]
    joined = docs.select(F.struct(*own).alias("doc_"), *row).join(lists, ["row_a", "row_b"], "left")
    text = F.col("doc_.text")
    between = F.split(text, ANY, -1)
    rebuilt = F.array_join(F.zip_with(between, F.concat(F.col("new_.surrogate"), F.array(F.lit(""))), lambda a, b: F.concat(a, b)), "")
    return joined.select(
        *[(F.when(F.col("new_").isNull(), text).otherwise(rebuilt) if c == "text" else F.col(f"doc_.`{c}`")).alias(c) for c in docs.columns if c != "n_replaced"],
        F.coalesce(F.size("new_"), F.lit(0)).alias("n_replaced"),
    )
