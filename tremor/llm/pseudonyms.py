"""Replace personal numbers and dates by pseudonyms of the same format.

Each value is a number in a range that its format allows, and a keyed Feistel network permutes
that range.  Equal values therefore get equal pseudonyms in every document, different values
stay different, and a pseudonym is again a valid card number, date or address.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
ADDRESS = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?!\d|\.\d)"
DATE = r"(?<![\d/.-])(?:(?:19|20)\d\d-[01]\d-[0-3]\d|[0-3]?\d/[0-3]?\d/(?:19|20)\d\d|[0-3]?\d\.[01]?\d\.(?:19|20)\d\d)(?![\d/-]|\.\d)"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
PHONE = "|".join((
    r"\+\d{1,3}[ .-]?\(\d{1,4}\)[ .-]?\d{3}[ .-]?\d{4}(?!\d)",
    r"\+[1-9]\d{7,14}(?!\d)",
    r"\+\d{1,3}(?:[ .-]\d{1,4}){0,2}[ .-]\d{5,10}(?!\d)",
    r"\+\d{1,3}(?:[ .-]\d)?(?:[ .-]\d{2,4}){2,4}(?!\d|\.\d)",
    r"(?<![\d(])\(\d{3}\)[ .-]?\d{3}[ .-]\d{4}(?!\d)",
    r"(?<!\d)(?<!\d[.-])(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}(?!\d|[.-]\d)",
))
#: What stays of a phone number.  No country code is the beginning of another, so none needs a separator.
COUNTRY = r"^(?:\+\d{1,3}(?=[ .(-])[ .-]?|\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})|1[ .-])"
CARD = r"(?<!\d)(?<!\d[ -])\d(?:[ -]?\d){12,18}(?![ -]?\d)"
#: Numbers are only tried where a digit, a plus or a bracket stands.
VALUE = f"(?=[0-9+(])(?:{'|'.join((ADDRESS, DATE, SOCIAL, PHONE, CARD))})|{EMAIL}"

#: Days from 1900-01-01 to 2100-01-01, as a product of two near-equal parts of the range.
DAYS = (150, 487)
#: Days after the 12th of a month, from 1900-01-13 to 2100-01-13.  With slashes only month-first dates name them.
LATE_DAYS = (177, 250)


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def _quotient(value: Column, by: int | Column) -> Column:
    """Whole quotient of two longs, without rounding through doubles."""
    by = F.lit(by).cast("long") if isinstance(by, int) else by
    return ((value - value % by).cast("decimal(20,0)") / by.cast("decimal(20,0)")).cast("long")


def permute(value: Column, left: int | Column, right: int | Column, key: str, use: str) -> Column:
    """A keyed permutation of 0 <= value < left * right.

    The value splits into a number below ``left`` and one below ``right``.  Each round adds a
    keyed digest of one part to the other, modulo that part's size, so every step can be undone.
    """
    left, right = (F.lit(x).cast("long") if isinstance(x, int) else x for x in (left, right))

    def digest(n: Column, part: Column) -> Column:
        return F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lit(use), left, right, n, part), 256), 1, 15), 16, 10).cast("long")

    def turn(parts: Column, n: Column) -> Column:
        a, b = parts["a"], parts["b"]
        return F.when(n % 2 == 1, F.struct(((a + digest(n, b) % left) % left).alias("a"), b.alias("b"))).otherwise(
            F.struct(a.alias("a"), ((b + digest(n, a) % right) % right).alias("b")))

    return bind(value, lambda v: F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), F.struct(_quotient(v, right).alias("a"), (v % right).alias("b")),
                                             turn, lambda p: p["a"] * right + p["b"]))


def permute_digits(digits: Column, key: str, use: str) -> Column:
    """Permutes strings of 2 to 18 digits among those of the same length."""
    power = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
    sizes = lambda d: F.struct(d.alias("d"), F.length(d).alias("n"), power(F.floor(F.length(d) / 2).cast("int")).alias("left"), power(F.ceil(F.length(d) / 2).cast("int")).alias("right"))
    return bind(bind(digits, sizes), lambda x: F.lpad(permute(x["d"].cast("long"), x["left"], x["right"], key, use).cast("string"), x["n"], "0"))


def refill(template: Column, digits: Column) -> Column:
    """The template with its digits replaced, in order, by the given ones."""
    return F.array_join(F.zip_with(F.split(template, r"\d"), F.split(digits, ""), lambda gap, digit: F.concat(gap, F.coalesce(digit, F.lit("")))), "")


def luhn_digit(payload: Column) -> Column:
    """The check digit that completes a card number."""
    weighed = lambda d, i: F.when(i % 2 == 0, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d)
    total = F.aggregate(F.transform(F.split(F.reverse(payload), "").cast("array<int>"), weighed), F.lit(0), lambda s, d: s + d)
    return ((10 - total % 10) % 10).cast("string")


def _card(found: Column, key: str) -> Column:
    hide = lambda payload: bind(permute_digits(payload, key, "card"), lambda hidden: refill(found, F.concat(hidden, luhn_digit(hidden))))
    return bind(F.regexp_replace(found, r"\D", ""), lambda digits: bind(
        F.substring(digits, F.lit(1), F.length(digits) - 1),
        lambda payload: F.when(luhn_digit(payload) == F.right(digits, F.lit(1)), hide(payload)).otherwise(found)))


def _late_date(found: Column, form: Column, key: str) -> Column:
    """A month-first date after the 12th becomes another one, so it never equals a day-first pseudonym."""
    start = F.to_date(F.lit("1900-01-01"))
    skipped = lambda month: F.datediff(F.add_months(start, month), start) - 12 * month  # late days before a month
    number = lambda date: F.datediff(date, start) - 12 * ((F.year(date) - 1900) * 12 + F.month(date))
    # A month has 18.4375 late days on average; the estimate is at most one month off.
    month = lambda n: bind(F.floor(n / 18.4375).cast("int"), lambda m: m - 1 + (skipped(m) <= n).cast("int") + (skipped(m + 1) <= n).cast("int"))
    back = lambda n: bind(month(n), lambda m: F.date_add(F.add_months(start, m), (12 + n - skipped(m)).cast("int")))
    date = F.try_to_timestamp(found, form).cast("date")
    return F.call_function("date_format", bind(permute(bind(date, number).cast("long"), *LATE_DAYS, key, "late date"), back), form)


def _date(found: Column, key: str) -> Column:
    """The pattern of a date follows from its separator and the digits before it.

    Dates with slashes are read day first where that is possible, and else month first.
    """
    start = F.to_date(F.lit("1900-01-01"))
    either = lambda short, long: F.when(found.rlike(r"^\d\d\D\d\d\D"), long).otherwise(short)
    form = F.when(found.contains("/"), either("d/M/yyyy", "dd/MM/yyyy")).when(found.contains("."), either("d.M.yyyy", "dd.MM.yyyy")).otherwise("yyyy-MM-dd")
    day = F.datediff(F.try_to_timestamp(found, form).cast("date"), start).cast("long")
    return F.coalesce(F.call_function("date_format", F.date_add(start, permute(day, *DAYS, key, "date").cast("int")), form),
                      F.when(found.contains("/"), _late_date(found, either("M/d/yyyy", "MM/dd/yyyy"), key)), found)


def _address(found: Column, key: str) -> Column:
    value = F.aggregate(F.split(found, r"\."), F.lit(0).cast("long"), lambda s, part: s * 256 + part.cast("long"))
    return bind(permute(value, 65536, 65536, key, "address"),
                lambda hidden: F.concat_ws(".", *[(F.shiftright(hidden, n) % 256).cast("string") for n in (24, 16, 8, 0)]))


def _social(found: Column, key: str) -> Column:
    """Areas 001 to 899 without 666, groups 01 to 99 and serials 0001 to 9999 are valid."""
    area, group, serial = (part.cast("long") for part in (F.substring(found, 1, 3), F.substring(found, 5, 2), F.substring(found, 8, 4)))
    value = ((area - 1 - (area > 666).cast("long")) * 99 + group - 1) * 9999 + serial - 1
    padded = lambda number, n: F.lpad(number.cast("string"), n, "0")
    skip = lambda number: number + (number >= 666).cast("long")
    hidden = bind(permute(value, 898 * 99, 9999, key, "social"), lambda h: F.concat_ws(
        "-", bind(_quotient(h, 9999 * 99) + 1, lambda a: padded(skip(a), 3)), padded(_quotient(h, 9999) % 99 + 1, 2), padded(h % 9999 + 1, 4)))
    return F.when((area >= 1) & (area <= 899) & (area != 666) & (group >= 1) & (serial >= 1), hidden).otherwise(found)


def _phone(found: Column, key: str) -> Column:
    """The country code stays; the digits after it change."""
    code = F.regexp_extract(found, COUNTRY, 0)
    return bind(code, lambda c: F.concat(c, bind(F.substring(found, F.length(c) + 1, F.length(found)), lambda rest: refill(
        rest, permute_digits(F.regexp_replace(rest, r"\D", ""), key, "phone")))))


def _email(found: Column, key: str) -> Column:
    """Names have no number format: the part before the @ becomes a keyed digest."""
    name = F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lit("email"), F.lower(found)), 256), 1, 14)
    return F.concat(F.lit("u"), name, F.lit("@"), F.substring_index(found, "@", -1))


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one value that ``VALUE`` matched; values that fail their check stay."""
    whole = lambda pattern: found.rlike(f"^(?:{pattern})$")
    return (F.when(found.contains("@"), _email(found, key)).when(whole(ADDRESS), _address(found, key)).when(whole(DATE), _date(found, key))
            .when(whole(SOCIAL), _social(found, key)).when(whole(PHONE), _phone(found, key)).otherwise(_card(found, key)))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal values in ``text`` replaced; adds ``n_replaced``.

    Card numbers must pass their check digit, dates must exist, lie in 1900 to 2099 and name the
    year in full, phone numbers need a plus or groups of 3, 3 and 4 digits, and social security
    numbers must be assignable; other numbers stay.  Phone numbers keep their country code and mail
    addresses their domain.  A null text stays null with 0 replaced.
    Other columns stay; one named ``n_replaced`` is replaced.
    """
    found = F.regexp_extract_all("text", F.lit(f"({VALUE})"), F.lit(1))
    docs = docs.withColumn("n_replaced", F.transform(found, lambda x: F.struct(x.alias("old"), pseudonym(x, key).alias("new"))))
    text = F.array_join(F.zip_with(F.split("text", VALUE), F.col("n_replaced.new"), lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), "")
    changed = F.coalesce(F.size(F.filter("n_replaced", lambda x: x["old"] != x["new"])), F.lit(0))
    return docs.select(*[F.when(F.size("n_replaced") > 0, text).otherwise(F.col("text")).alias("text") if c == "text" else
                         F.greatest(changed, F.lit(0)).cast("long").alias(c) if c == "n_replaced" else F.col(f"`{c}`") for c in docs.columns])
