"""Replace personal numbers, dates and addresses by keyed pseudonyms of the same format.

Found values go through a Feistel network: the value is split in two, and in each
round the characters of one half are shifted within their own kind (digits,
small letters, capitals) by a keyed SHA-256 of the other half. This permutes all
values of a format: different values stay different, equal ones stay linked
across documents, and a reader without the key cannot turn them back. Only
built-in SQL functions are used.

What is replaced, and what stays valid:

- payment card numbers that pass the Luhn check; the result passes it too. Numbers
  next to a card, such as its expiry date or security code, don't hide it: every
  place where a card in a usual grouping could start is checked on its own
- telephone numbers; country code and punctuation stay
- social security numbers (ddd-dd-dddd)
- IPv4 addresses; the result is an address
- calendar dates (yyyy-mm-dd, dd.mm.yyyy, mm/dd/yyyy); the result is a date
- e-mail addresses; the part before the @ is replaced

Digit runs that fail validation are left alone. Null texts stay null, with 0
replacements; empty texts, tables and repeated rows need no special care.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"

#: Formats in the order in which they are tried.
FORMATS = {
    # Each part is one run of characters that starts in one place only, so that long runs take linear time and no stack.
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++\.(?!\.)[A-Za-z0-9.-]*[A-Za-z0-9-]",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "iso_date": r"\d{4}-\d{2}-\d{2}",
    "dotted_date": r"\d{2}\.\d{2}\.\d{4}",
    "slashed_date": r"\d{2}/\d{2}/\d{4}",
    "ip": rf"{_OCTET}(?:\.{_OCTET}){{3}}",
    "card": r"\d(?:[ -]?\d){12,18}",
}
_BEFORE, _AFTER = r"(?<![A-Za-z0-9_.])", r"(?![A-Za-z0-9_]|\.\d)"
PERSONAL = f"{_BEFORE}(?:{'|'.join(FORMATS.values())}){_AFTER}"

#: Cards as they are usually written. The lookahead finds those that overlap, too.
_USUAL_CARDS = [rf"{_BEFORE}(?=({form}){_AFTER})" for form in (r"\d{13,19}", r"\d{4}(?:[ -]\d{4}){3}", r"\d{4}(?:[ -]\d{4}){3}[ -]\d{1,3}", r"\d{4}[ -]\d{6}[ -]\d{4,5}")]

_DATE_FORMS = {"iso_date": "yyyy-MM-dd", "dotted_date": "dd.MM.yyyy", "slashed_date": "MM/dd/yyyy"}

# Dates are permuted within spans of 270 * 270 days, about 200 years.
_DATE_SIDE = 270


def _digest(key: str | Column, round_no: Column, other: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), round_no.cast("string"), other), 256)


def _number(digest: Column, place: Column | int) -> Column:
    """Four hexadecimal digits of a digest as a number."""
    return F.conv(F.substring(digest, (F.lit(place) if isinstance(place, int) else place) * 4 + 1, F.lit(4)), 16, 10).cast("int")


def _shift(text: Column, digest: Column) -> Column:
    """Shift each character within its kind by the digest's numbers."""

    def one(char: Column, place: Column) -> Column:
        by, code = _number(digest, place % 16), F.ascii(char)
        out = char
        for low, high in (("0", "9"), ("a", "z"), ("A", "Z")):
            size = ord(high) - ord(low) + 1
            out = F.when(char.between(low, high), F.char(ord(low) + (code - ord(low) + by) % size)).otherwise(out)
        return out

    return F.when(text == "", text).otherwise(F.array_join(F.transform(F.split(text, ""), one), ""))


def _shift_one(char: Column, digest: Column) -> Column:
    """A single letter or digit, shifted within its kind by at least one step."""
    out, code = char, F.ascii(char)
    for low, high in (("0", "9"), ("a", "z"), ("A", "Z")):
        size = ord(high) - ord(low) + 1
        out = F.when(char.between(low, high), F.char(ord(low) + (code - ord(low) + 1 + _number(digest, 0) % (size - 1)) % size)).otherwise(out)
    return out


def permute_text(text: Column, key: str | Column) -> Column:
    """Keyed permutation of all texts with the same kinds of characters in the same places."""
    half = F.floor(F.length(text) / 2).cast("int")
    start = F.struct(F.substring(text, F.lit(1), half).alias("a"), F.substring(text, half + 1, F.length(text)).alias("b"))
    step = lambda s, r: F.struct(s["b"].alias("a"), _shift(s["a"], _digest(key, r, s["b"])).alias("b"))
    halves = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda s: F.concat(s["a"], s["b"]))
    return F.when(F.length(text) == 1, _shift_one(text, _digest(key, F.lit(0), F.lit("")))).otherwise(halves)


def _permute_number(number: Column, side: int, key: str | Column) -> Column:
    """Keyed permutation of the numbers below ``side`` squared."""
    start = F.struct((F.floor(number / side)).cast("long").alias("a"), (number % side).cast("long").alias("b"))
    step = lambda s, r: F.struct(s["b"].alias("a"), ((s["a"] + _number(_digest(key, r, s["b"].cast("string")), 0)) % side).cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda s: s["a"] * side + s["b"])


def _luhn_sum(digits: Column, doubled: int) -> Column:
    """Luhn sum; every second digit from the right counts double, the last one if ``doubled`` is 0."""
    double = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == doubled, double(d.cast("int"))).otherwise(d.cast("int")))
    return F.aggregate(values, F.lit(0), lambda a, d: a + d)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _patterns(text: Column) -> Column:
    """For each text, what to look for: its valid card numbers as they stand, and all other formats."""
    usual = [F.regexp_extract_all(text, F.lit(form), F.lit(1)) for form in _USUAL_CARDS]
    loose = F.filter(F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0)), lambda v: v.rlike(f"^{FORMATS['card']}$"))
    cards = F.array_distinct(F.filter(F.concat(*usual, loose), lambda v: _luhn_sum(_digits(v), 1) % 10 == 0))
    others = [form for name, form in FORMATS.items() if name != "card"]
    return F.concat(F.lit(f"{_BEFORE}(?:"), F.array_join(F.concat(F.array(F.lit(others[0])), cards, F.array(*map(F.lit, others[1:]))), "|"), F.lit(f"){_AFTER}"))


def _with_digits(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order; all else stays."""
    gaps = F.split(value, "[0-9]")
    return F.array_join(F.zip_with(gaps, F.split(digits, ""), lambda gap, d: F.concat(gap, F.coalesce(d, F.lit("")))), "")


def pseudonym(value: Column, key: str | Column) -> Column:
    """The pseudonym of one found value; the value itself if it fails validation."""
    whole = lambda name: value.rlike(f"^(?:{FORMATS[name]})$")
    digits = _digits(value)

    body = permute_text(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
    checked = F.transform(F.array(body), lambda b: F.concat(b, ((10 - _luhn_sum(b, 0) % 10) % 10).cast("string")))[0]
    card = F.when(_luhn_sum(digits, 1) % 10 == 0, _with_digits(value, checked)).otherwise(value)

    country = F.length(digits) - 10
    phone = _with_digits(value, F.concat(F.substring(digits, F.lit(1), country), permute_text(F.substring(digits, country + 1, F.lit(10)), key)))

    octets = F.transform(F.split(value, r"\."), lambda o: o.cast("long"))
    address = F.aggregate(octets, F.lit(0).cast("long"), lambda a, o: a * 256 + o)
    new = F.transform(F.array(_permute_number(address, 65536, key)), lambda n: F.concat_ws(".", *[(F.shiftright(n, s) % 256).cast("string") for s in (24, 16, 8, 0)]))[0]

    out = F.when(whole("email"), F.concat(permute_text(F.substring_index(value, "@", 1), key), F.lit("@"), F.substring_index(value, "@", -1)))
    out = out.when(whole("phone"), phone).when(whole("ssn"), _with_digits(value, permute_text(digits, key)))
    for name, form in _DATE_FORMS.items():
        day = F.unix_date(F.try_to_timestamp(value, F.lit(form)).cast("date"))
        span = _DATE_SIDE * _DATE_SIDE
        origin = F.floor((day + 25567) / span) * span - 25567  # spans count from 1900-01-01
        moved = F.date_from_unix_date((origin + _permute_number(day - origin, _DATE_SIDE, key)).cast("int"))
        out = out.when(whole(name), F.coalesce(F.date_format(moved, form), value))
    return out.when(whole("ip"), new).otherwise(card)


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text", count_col: str = "n_replaced") -> DataFrame:
    """``docs`` with pseudonyms in the text and the number of values replaced.

    An input column named ``count_col`` is replaced.
    """
    text = F.col(text_col)
    # The key is a value of a table of its own, not of the plan, which is written to logs.
    secret = docs.sparkSession.createDataFrame([(key,)], "secret string")
    helpers = ["_personal_key", "_personal_pattern", "_personal_values", "_personal_pseudonyms"]
    key_col, pattern, values, new = map(F.col, helpers)
    # Texts without a digit or an @ sign, which are most, are passed on at once.
    may_hold_card = text.rlike(r"\d(?:[ -]?\d){12}")
    rows = docs.withColumn(helpers[0], secret.scalar())
    rows = rows.withColumn(helpers[1], F.when(may_hold_card, _patterns(text)).otherwise(F.lit(PERSONAL)))
    found = F.when(text.rlike("[0-9@]"), F.regexp_extract_all(text, pattern, F.lit(0))).otherwise(F.array().cast("array<string>"))
    rows = rows.withColumn(helpers[2], F.coalesce(found, F.array().cast("array<string>")))
    rows = rows.withColumn(helpers[3], F.transform(values, lambda v: pseudonym(v, key_col)))
    changed = F.zip_with(F.split(text, pattern), new, lambda gap, v: F.concat(gap, F.coalesce(v, F.lit(""))))
    replaced = F.size(F.filter(F.zip_with(values, new, lambda a, b: a != b), lambda x: x)).cast("long")
    return rows.withColumn(count_col, replaced).withColumn(text_col, F.when(F.size(values) > 0, F.array_join(changed, "")).otherwise(text)).drop(*helpers)
