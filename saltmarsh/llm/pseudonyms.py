"""Format-preserving Feistel pseudonyms for personal data.

Card numbers (with a right check digit), phone and social-security numbers, IP
addresses, dates, hexadecimal secrets and the names in e-mail addresses are
replaced by others of the same format. The replacement is a keyed permutation:
equal values get equal pseudonyms in every document, different values get
different ones, and without the key nothing can be traced back.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saltmarsh.llm.storage import documents

ROUNDS = 10
SECRET_SETTING = "saltmarsh.pseudonyms.secret"

# What is looked for, in order of preference.
FORMATS = {
    "email": r"(?<![\w.+-])[\w.+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "secret": r"(?<!\w)(?:[0-9a-f]{32,}+|[0-9A-F]{32,}+)(?!\w)",
    "card": r"(?<![\w.])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\w)",
    "address": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)",
    "day": r"(?<![\w-])\d{4}-\d{2}-\d{2}(?![\w-])|(?<![\w/.])\d{2}([/.])\d{2}\1\d{4}(?!\w)",
    "social": r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\w-])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{4}(?!\w)"
    r"|(?<![\w+])\+\d{1,3}(?:[ .-]\d{2,4}){3,4}(?!\w)|(?<![\w+])\+\d{8,15}(?!\w)|(?<![\w.-])\d{3}([.-])\d{3}\2\d{4}(?!\w)",
}
PATTERN = "|".join(FORMATS.values())
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def permuted(symbols: Column, sizes: Column, key: Column) -> Column:
    """Permute arrays of numbers in which the one at place ``i`` stays below ``sizes[i]``.

    A Feistel network: in turn, the even and the odd places are shifted by a
    keyed hash of the others, which can be undone only with the key.
    """

    def one_round(state: Column, turn: Column) -> Column:
        others = F.array_join(F.filter(state, lambda _, i: i % 2 != turn % 2).cast("array<string>"), ".")

        def shifted(x: Column, i: Column) -> Column:
            digest = F.sha2(F.concat_ws("|", key, F.size(state), turn, i, others), 256)
            shift = F.conv(F.substring(digest, 1, 14), 16, 10).cast("long")
            return F.when(i % 2 == turn % 2, F.pmod(x + shift, F.get(sizes, i)).cast("long")).otherwise(x)

        return F.transform(state, shifted)

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), symbols.cast("array<bigint>"), one_round)


def _characters(value: Column, alphabet, key: Column) -> Column:
    """Permute the letters and digits of ``value`` in their alphabets; all others keep their places."""
    characters = F.filter(F.split(value, ""), lambda c: c != "")
    free = F.filter(characters, lambda c: c.rlike("[0-9A-Za-z]"))
    symbols = F.transform(free, lambda c: F.instr(alphabet(c), c) - 1)
    moved = permuted(symbols, F.transform(free, lambda c: F.length(alphabet(c))), key)

    def placed(c: Column, i: Column) -> Column:
        before = F.length(F.regexp_replace(F.substring(value, F.lit(1), i), "[^0-9A-Za-z]", ""))
        return F.when(c.rlike("[0-9A-Za-z]"), F.substring(alphabet(c), (F.get(moved, before) + 1).cast("int"), F.lit(1))).otherwise(c)

    return F.array_join(F.transform(characters, placed), "")


def _plain(c: Column) -> Column:
    return F.when(c.rlike("[0-9]"), F.lit(DIGITS)).when(c.rlike("[a-z]"), F.lit(LOWER)).otherwise(F.lit(UPPER))


def luhn_sum(number: Column, first: int) -> Column:
    """Luhn sum of a string of digits from the right; ``first`` is 1 when the last digit counts once, else 2."""
    digits = F.filter(F.split(F.reverse(number), ""), lambda c: c != "")

    def weighed(c: Column, i: Column) -> Column:
        x = c.cast("int") * F.when((i + first) % 2 == 1, 1).otherwise(2)
        return F.when(x > 9, x - 9).otherwise(x)

    return F.aggregate(F.transform(digits, weighed), F.lit(0), lambda a, b: a + b)


def _card(value: Column, key: Column) -> Column:
    """All digits but the last are permuted; the last is again the right check digit. Wrong numbers stay."""
    digits = F.regexp_replace(value, "[ -]", "")
    body = _characters(F.substring(value, F.lit(1), F.length(value) - 1), _plain, key)
    check = F.pmod(-luhn_sum(F.regexp_replace(body, "[ -]", ""), 2), F.lit(10))
    return F.when(luhn_sum(digits, 1) % 10 == 0, F.concat(body, check.cast("string"))).otherwise(value)


def _address(value: Column, key: Column) -> Column:
    parts = F.split(value, r"\.").cast("array<int>")
    moved = permuted(parts, F.array_repeat(F.lit(256), 4), key)
    return F.when(F.array_max(parts) < 256, F.array_join(moved.cast("array<string>"), ".")).otherwise(value)


def _social(value: Column, key: Column) -> Column:
    """Area 001 to 899 without 666, group 01 to 99 and serial 0001 to 9999, permuted within these ranges."""
    area, group, serial = (F.get(F.split(value, "-"), F.lit(i)).cast("int") for i in range(3))
    places = F.array(F.when(area > 666, area - 2).otherwise(area - 1), group - 1, serial - 1)
    moved = permuted(places, F.array(F.lit(898), F.lit(99), F.lit(9999)), key)
    first = F.get(moved, F.lit(0)) + 1
    numbers = F.when(first >= 666, first + 1).otherwise(first), F.get(moved, F.lit(1)) + 1, F.get(moved, F.lit(2)) + 1
    return F.format_string("%03d-%02d-%04d", *numbers)


def _day(value: Column, key: Column) -> Column:
    """Another day of the same year, in the same notation."""
    out = value
    for like, form in (("%-%", "yyyy-MM-dd"), ("%/%", "dd/MM/yyyy"), ("%.%", "dd.MM.yyyy")):
        day = F.try_to_date(value, form)
        leap = F.dayofyear(F.make_date(F.year(day), F.lit(12), F.lit(31))) == 366
        # 365 = 5 x 73 and 366 = 6 x 61
        sizes = F.when(leap, F.array(F.lit(6), F.lit(61))).otherwise(F.array(F.lit(5), F.lit(73)))
        place = F.dayofyear(day) - 1
        split = F.array(F.floor(place / F.get(sizes, F.lit(1))), place % F.get(sizes, F.lit(1)))
        moved = permuted(split, sizes, F.concat_ws("|", key, F.year(day)))
        number = (F.get(moved, F.lit(0)) * F.get(sizes, F.lit(1)) + F.get(moved, F.lit(1))).cast("int")
        other = F.date_format(F.date_add(F.make_date(F.year(day), F.lit(1), F.lit(1)), number), form)
        out = F.when(value.like(like) & day.isNotNull(), other).otherwise(out)
    return out


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of a string that ``PATTERN`` has found; one that fails its format's check stays."""

    def own(name: str) -> Column:
        return F.concat_ws("|", key, F.lit(name))

    def hexadecimal(c: Column) -> Column:
        return F.when(value.rlike("[A-F]"), F.lit(DIGITS + "ABCDEF")).otherwise(F.lit(DIGITS + "abcdef"))

    def is_(name: str) -> Column:
        return value.rlike(f"^(?:{FORMATS[name]})$".replace(r"\2", r"\1"))

    name_length = F.instr(value, "@") - 1
    email = F.concat(
        _characters(F.substring(value, F.lit(1), name_length), _plain, own("email")),
        F.substring(value, name_length + 1, F.length(value)),
    )
    country = F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])", 0)
    phone = F.concat(country, _characters(F.substring(value, F.length(country) + 1, F.length(value)), _plain, own("phone")))
    return (
        F.when(F.contains(value, F.lit("@")), email)
        .when(is_("secret"), _characters(value, hexadecimal, own("secret")))
        .when(is_("card"), _card(value, own("card")))
        .when(is_("address"), _address(value, own("address")))
        .when(is_("day"), _day(value, own("day")))
        .when(is_("social"), _social(value, own("social")))
        .otherwise(phone)
    )


def pseudonymise(docs: DataFrame, secret: str, text: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced, and ``replaced``, how many values changed.

    All other columns pass through; an input column named ``replaced`` is
    replaced. Text around the values stays as it is, and so do null and empty
    texts. Letters outside A-Z in the name of an e-mail address keep their places.
    """
    found = docs.withColumn("__found", F.regexp_extract_all(F.col(text), F.lit(PATTERN), F.lit(0)))
    named = found.withColumn(
        "__named",
        F.when(F.size("__found") > 0, F.transform("__found", lambda v: pseudonym(v, F.lit(secret)))),
    )
    between = F.split(F.col(text), PATTERN, -1)
    ends = F.concat(F.col("__named"), F.array(F.lit("")))
    whole = F.array_join(F.zip_with(between, ends, lambda a, b: F.concat(a, b)), "")
    changed = F.size(F.filter(F.zip_with("__found", "__named", lambda a, b: a != b), lambda x: x))
    return named.withColumns(
        {
            text: F.when(F.col("__named").isNotNull(), whole).otherwise(F.col(text)),
            "replaced": F.when(F.col("__named").isNotNull(), changed).otherwise(F.lit(0)),
        }
    ).drop("__found", "__named")


def pseudonymise_documents(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Replace personal data in every document by pseudonyms under ``secret``.

    The secret defaults to the session setting ``saltmarsh.pseudonyms.secret``.
    Without one, each run draws a new secret and forgets it: pseudonyms are then
    linked within the run only.
    """
    secret = secret or spark.conf.get(SECRET_SETTING, None) or secrets.token_hex(32)
    return pseudonymise(documents(spark, root), secret).select("doc_id", "text", "replaced")
