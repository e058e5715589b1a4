"""Format-preserving pseudonyms for personal data in running text.

Numbers, dates and names of accounts are found by pattern, checked (digits of
a card must have a right check digit, a date must exist, ...) and replaced by
a keyed permutation within their own format: a date by a date, a card number
by one with a right check digit, a digit by a digit. The permutation is a
Feistel network, so different values never meet in one pseudonym, and equal
values get the same pseudonym in every document, however they are spaced.

Everything is built from Spark's own expressions. Rows are independent of each
other, so nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.llm.words import let

ROUNDS = 8

_NAME = r"A-Za-z0-9À-ɏ._%+\-"
EMAIL = rf"(?<![{_NAME}])[{_NAME}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
SECRET_NAME = (r"(?=[PpTtSsAa])(?<![A-Za-z0-9])(?i:password|passwd|pwd|passphrase|token|secret|api[_-]?key|access[_-]?key)"
               r"[ \t]{0,3}[=:][ \t]{0,3}[\"']?")
SECRET = SECRET_NAME + r"[A-Za-z0-9/+_-]{8,}+"
DATE = r"(?<![\w/.-])(?:\d{4}-\d{2}-\d{2}|\d{2}([/.])\d{2}\1\d{4})(?!\w|[/.-]\d)"
ADDRESS = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)"
SOCIAL = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
PHONE = (r"(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,3}"
         r"|\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}|\d{3}([.-])\d{3}\2\d{4})(?!\w)")
CARD = r"(?<![\w-])(?:\d{13,19}|\d{4}([ -])\d{4}\3\d{4}\3\d{4}|\d{4}([ -])\d{6}\4\d{5})(?![\w-])"
#: The first pattern that fits at a place wins. Most places are ruled out by
#: the one look at what numbers begin with.
PERSONAL = "|".join((EMAIL, SECRET, rf"(?=[0-9+(])(?:{'|'.join((DATE, ADDRESS, SOCIAL, PHONE, CARD))})"))

#: Dates are permuted within spans of 120 years, the first one from here on.
FIRST_DAY = "1920-01-01"
#: Each span has 90 * 487 days.
DAY_PARTS = (90, 487)


def permute(values: Column, sizes: Column, key: str, kind: str) -> Column:
    """Permute an array of integers, each from 0 up to its size (exclusive).

    A Feistel network over the two halves of the array: each round adds to one
    half numbers derived from the key and the other half, then swaps them. A
    single number has no other half and is shifted by the key alone.
    """
    half = (F.size(values) / 2).cast("int")
    rest = F.size(values) - half
    start = F.struct(F.slice(values, F.lit(1), half).alias("a"), F.slice(sizes, F.lit(1), half).alias("na"),
                     F.slice(values, half + 1, rest).alias("b"), F.slice(sizes, half + 1, rest).alias("nb"))

    def turn(state: Column, number: Column) -> Column:
        seen = F.concat_ws("|", F.lit(key), F.lit(kind), number.cast("string"), F.array_join(state["nb"], ","),
                           F.array_join(state["b"], ","))

        def add(v: Column, i: Column) -> Column:
            digest = F.sha2(F.concat_ws("|", seen, i.cast("string")), 256)
            drawn = F.conv(F.substring(digest, 1, 12), 16, 10).cast("bigint")
            return F.pmod(v + drawn, F.element_at(state["na"], i + 1)).cast("int")

        return F.struct(state["b"].alias("a"), state["nb"].alias("na"),
                        F.transform(state["a"], add).alias("b"), state["na"].alias("nb"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: F.concat(s["a"], s["b"]))


def _characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0))


def _permute_text(text: Column, key: str, kind: str) -> Column:
    """Permute a text's ASCII letters and digits within lower case, upper case
    and digits. All other characters stay and have no influence."""
    code = F.ascii

    def base(c: Column) -> Column:
        return F.when(code(c) >= 97, 97).when(code(c) >= 65, 65).otherwise(48)

    def filled(symbols: Column) -> Column:
        moved = permute(F.transform(symbols, lambda c: code(c) - base(c)),
                        F.transform(symbols, lambda c: F.when(code(c) >= 65, 26).otherwise(10)), key, kind)
        return let(F.zip_with(symbols, moved, lambda c, v: F.char(base(c) + v)), place)

    def place(new: Column) -> Column:
        def before(i: Column) -> Column:
            return F.length(F.regexp_replace(F.substr(text, F.lit(1), i + 1), "[^0-9A-Za-z]", ""))

        return F.array_join(F.transform(_characters(text), lambda c, i: F.when(
            c.rlike("[0-9A-Za-z]"), F.element_at(new, before(i))).otherwise(c)), "")

    symbols = _characters(F.regexp_replace(text, "[^0-9A-Za-z]", ""))
    return F.when(F.size(symbols) == 0, text).otherwise(let(symbols, filled))


def _check_sum(digits: Column) -> Column:
    """Luhn sum: from the right, every second digit is doubled and, above 9,
    counts 9 less."""
    def worth(c: Column, i: Column) -> Column:
        d = (F.ascii(c) - 48) * (i % 2 + 1)
        return F.when(d > 9, d - 9).otherwise(d)
    return F.aggregate(F.transform(_characters(F.reverse(digits)), worth), F.lit(0), lambda a, b: a + b)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _card(found: Column, key: str) -> Column:
    new = _permute_text(F.substr(found, F.lit(1), F.length(found) - 1), key, "card")
    numbered = let(new, lambda n: F.concat(n, F.pmod(-_check_sum(F.concat(_digits(n), F.lit("0"))), F.lit(10)).cast("string")))
    return F.when(_check_sum(_digits(found)) % 10 == 0, numbered).otherwise(found)


def _address(found: Column, key: str) -> Column:
    parts = F.transform(F.split(found, r"\."), lambda p: p.cast("int"))
    new = F.array_join(permute(parts, F.transform(parts, lambda _: F.lit(256)), key, "address"), ".")
    return F.when(F.forall(parts, lambda p: p < 256), new).otherwise(found)


def _date(found: Column, key: str) -> Column:
    span, low = DAY_PARTS[0] * DAY_PARTS[1], DAY_PARTS[1]

    def moved(day: Column, form: str) -> Column:
        number = F.datediff(day, F.lit(FIRST_DAY).cast("date"))
        inside = F.pmod(number, F.lit(span))
        parts = permute(F.array((inside / low).cast("int"), (inside % low).cast("int")),
                        F.array(*map(F.lit, DAY_PARTS)), key, "date")
        new = let(parts, lambda p: p[0] * low + p[1])
        return F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), number - inside + new), form)

    out = found
    for shape, form in ((r"^\d{4}-", "yyyy-MM-dd"), (r"/", "dd/MM/yyyy"), (r"^\d\d\.", "dd.MM.yyyy")):
        day = F.try_to_timestamp(found, F.lit(form)).cast("date")
        out = F.when(found.rlike(shape), F.coalesce(moved(day, form), found)).otherwise(out)
    return out


def _after(found: Column, prefix: str, key: str, kind: str) -> Column:
    """Keep what ``prefix`` matches and permute the rest."""
    kept = F.regexp_extract(found, prefix, 0)
    return F.concat(kept, _permute_text(F.substr(found, F.length(kept) + 1), key, kind))


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one piece of text that ``PERSONAL`` matched; the piece
    itself if it fails its kind's check."""
    user = F.regexp_extract(found, "^[^@]+", 0)
    count = F.length(_digits(found))
    return (F.when(found.rlike("@"), F.concat(_permute_text(user, key, "email"), F.regexp_extract(found, "@.*", 0)))
            .when(found.rlike("^[A-Za-z]"), _after(found, SECRET_NAME, key, "secret"))
            .when(found.rlike(r"^\d{4}-\d{2}-\d{2}$|^\d{2}[/.]\d{2}[/.]\d{4}$"), _date(found, key))
            .when(found.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), _address(found, key))
            .when(found.rlike(r"^\d{3}-\d{2}-\d{4}$"), F.when(
                found.rlike(r"^(000|666|9)|-00-|-0000$"), found).otherwise(_permute_text(found, key, "social")))
            .when(found.rlike(r"^[+(]") | (count == 10), F.when(
                count.between(8, 15), _after(found, r"^(\+\d{1,3}(?=[ .(-]))?", key, "phone")).otherwise(found))
            .otherwise(_card(found, key)))


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text",
                 count_out: str | None = "replaced") -> DataFrame:
    """Replace the personal data of every whole text, and count the pieces
    replaced in ``count_out`` (``None``: no such column).

    Replaced are e-mail users, values named as password, token or key,
    existing dates (ISO, or day first with slashes or dots), IPv4 addresses,
    social security and phone numbers, and card numbers with a right check
    digit. Texts without any, empty texts and nulls stay as they are, with
    count 0. Other columns stay; an earlier ``count_out`` is replaced.
    """
    text = F.col(text_col)
    pieces = F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0))

    def rebuilt(found: Column) -> Column:
        def joined(new: Column) -> Column:
            changed = F.aggregate(F.zip_with(found, new, lambda a, b: (a != b).cast("int")), F.lit(0), lambda a, b: a + b)
            whole = F.array_join(F.zip_with(F.split(text, PERSONAL), new,
                                            lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
            return F.struct(whole.alias("text"), changed.alias("count"))
        return F.when(F.size(found) > 0, let(F.transform(found, lambda m: pseudonym(m, key)), joined)).otherwise(
            F.struct(text.alias("text"), F.lit(0).alias("count")))

    done = docs.withColumn("_new", let(pieces, rebuilt))
    columns = {text_col: F.when(text.isNotNull(), F.col("_new.text"))}
    if count_out:
        columns[count_out] = F.coalesce("_new.count", F.lit(0))
    return done.withColumns(columns).drop("_new")
