"""Format-preserving pseudonyms for personal data in text.

Each kind of value is found by a pattern, validated, read as digits, permuted under a key and written back in its own
format. A card number stays a valid card number and a date a real date. Equal values get equal pseudonyms in every
document, and different values different ones, with no table of them and no shuffle. Everything is a built-in
expression.

Formats as small as a date can be guessed from context or frequency, as with any consistent pseudonym. A digest of the
key stands in the query plan, so guard plans and event logs like the key.
"""

import calendar
import string
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_min,
    array_position,
    array_remove,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    format_string,
    lit,
    pmod,
    position,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sha2,
    size,
    split,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from shelfspark.llm import feistel
from shelfspark.llm.columns import (
    let,
    make_struct,
    total,
    whole_text,
    with_struct_fields,
)

# A character of an e-mail address stays within its alphabet. One that is in none stays as it is.
_LOWER_ALPHABETS = (
    string.ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
)
_ALPHABETS = [
    string.digits,
    *_LOWER_ALPHABETS,
    *(alphabet.upper() for alphabet in _LOWER_ALPHABETS),
]

# The countries whose international bank account numbers have each length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE RS",
    23: "AE IL",
    24: "CZ ES PK RO SA SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC",
    28: "CY HU PL",
    29: "BR UA",
    31: "MT",
}

# Dates are permuted within the years 1900 to 2099, which have 17 x 4297 days.
_FIRST_DAY = "1900-01-01"
_DAY_RADICES = (17, 4297)


class PiiFormat(NamedTuple):
    """One format. `read` gives a valid value's `digits` and their `radices`; `write` puts other digits into it."""

    name: str
    pattern: str
    is_valid: Callable[[Column], Column]
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]


def pseudonymize(docs: DataFrame, key: str, inverse: bool = False) -> DataFrame:
    """Replace the personal data in `text` with pseudonyms, and add a count `n_<kind>` for each of `KINDS`.

    A text keeps its length, and all outside the values stays as it is. So does a value that fails validation, such as
    30 February. With `inverse`, the same key turns pseudonyms back into the originals. A null text stays null, with
    counts of 0; repeated rows get the same result.
    """
    anywhere = "|".join(f"(?:{kind.pattern})" for kind in PII_FORMATS)

    def rewrite(text: Column, found: Column) -> Column:
        rewritten = when(
            size(found) > 0, _replace_matches(text, found["value"], anywhere)
        ).otherwise(col("text"))
        counts = {
            f"n_{kind.name}": size(found) - size(array_remove(found["kind"], kind.name))
            for kind in PII_FORMATS
        }
        return make_struct(text=rewritten, **counts)

    def scrub(text: Column) -> Column:
        candidates = when(
            text.rlike("[0-9@]"), regexp_extract_all(text, lit(anywhere), 0)
        ).otherwise(array())
        found = transform(
            candidates, lambda value: _pseudonymize_value(value, key, inverse)
        )
        return let(found, partial(rewrite, text))

    return with_struct_fields(docs, let(whole_text("text"), scrub))


def derive_corpus_key(docs: DataFrame) -> str:
    """A key that only a holder of all original texts can compute. Any change to the corpus gives another."""
    digests = docs.select(sha2(whole_text("text"), 256).alias("digest"))
    parts = (
        conv(substring("digest", 1 + 16 * part, 16), 16, 10).cast("DECIMAL(38)")
        for part in range(4)
    )
    return "-".join(map(str, digests.agg(*map(F.sum, parts)).first()))


def _pseudonymize_value(value: Column, key: str, inverse: bool) -> Column:
    """A candidate's `kind`, empty if it is valid as none, and the `value` to put in its place."""
    fits = (
        when(when(value.rlike(f"^(?:{k.pattern})$"), k.is_valid(value)), k.name)
        for k in PII_FORMATS
    )

    def replace(name: Column) -> Column:
        def by_kind(branch: Callable[[PiiFormat], Column]) -> Column:
            return coalesce(
                *(when(name == kind.name, branch(kind)) for kind in PII_FORMATS)
            )

        permuted = let(
            by_kind(lambda kind: kind.read(value)),
            lambda number: feistel.permute(
                number["digits"], number["radices"], name, key, inverse
            ),
        )
        written = let(
            permuted, lambda digits: by_kind(lambda kind: kind.write(value, digits))
        )
        return make_struct(kind=name, value=when(name == "", value).otherwise(written))

    return let(coalesce(*fits, lit("")), replace)


def _extract_numbers(value: Column, pattern: str = "[0-9]+") -> Column:
    return regexp_extract_all(value, lit(pattern), 0).cast("ARRAY<INT>")


def _extract_digits(value: Column) -> Column:
    return _extract_numbers(value, "[0-9]")


def _with_decimal_radices(digits: Column) -> Column:
    return make_struct(digits=digits, radices=array_repeat(lit(10), size(digits)))


def _replace_matches(
    value: Column, replacements: Column, pattern: str = "[0-9]"
) -> Column:
    """The value with its matches of the pattern replaced in order."""
    gaps = split(value, pattern)
    texts = replacements.cast("ARRAY<STRING>")
    return array_join(
        zip_with(gaps, texts, lambda gap, new: concat_ws("", gap, new)), ""
    )


def _drop_last(digits: Column) -> Column:
    return F.slice(digits, 1, size(digits) - 1)


def _luhn_remainder(digits: Column) -> Column:
    def weighted(digit: Column, place: Column) -> Column:
        return (
            when(place % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return total(transform(reverse(digits), weighted)) % 10


def _long_number_format(name: str, is_valid: Callable[[Column], Column]) -> PiiFormat:
    """13 to 19 digits. The last is set to keep the Luhn remainder, so valid numbers stay valid and others invalid."""

    def write(value: Column, digits: Column) -> Column:
        check = pmod(
            _luhn_remainder(_extract_digits(value))
            - _luhn_remainder(array_append(digits, 0)),
            lit(10),
        )
        return _replace_matches(value, array_append(digits, check))

    pattern = _with_boundaries(
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"
    )
    return PiiFormat(
        name,
        pattern,
        is_valid,
        lambda value: _with_decimal_radices(_drop_last(_extract_digits(value))),
        write,
    )


def _iban_format() -> PiiFormat:
    """The digits of the account. The two check digits keep the remainder modulo 97, so a mistyped one stays invalid."""

    def account(value: Column) -> Column:
        return substr(value, lit(5))

    def remainder(value: Column) -> Column:
        characters = regexp_extract_all(
            concat(account(value), substring(value, 1, 4)), lit(r"\w"), 0
        )
        numbers = transform(
            characters, lambda character: conv(character, 36, 10).cast("int")
        )
        return aggregate(
            numbers,
            lit(0),
            lambda so_far, n: (so_far * when(n < 10, 10).otherwise(100) + n) % 97,
        )

    def write(value: Column, digits: Column) -> Column:
        country = substring(value, 1, 2)
        new = _replace_matches(account(value), digits)
        check = 2 + pmod(
            remainder(value) - remainder(concat(country, lit("02"), new)), lit(97)
        )
        return format_string("%s%02d%s", country, check, new)

    layouts = "|".join(
        rf"(?:{countries.replace(' ', '|')})(?!00|01|99)\d\d(?: ?[A-Z\d]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES.items()
    )
    return PiiFormat(
        "iban",
        _with_boundaries(layouts, start=r"[A-Z]{2}\d"),
        lambda value: size(_extract_digits(account(value))) >= 8,
        lambda value: _with_decimal_radices(_extract_digits(account(value))),
        write,
    )


def _phone_format() -> PiiFormat:
    """North American and international layouts with 8 to 15 digits. A country code that is set apart stays."""
    north_american = r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
    international = r"\+\d{8,15}|\+\d{1,3}(?:[ .-]\d{1,8}){1,5}"
    country = r"^(?:\+\d{1,3}(?=[ .(-]))?"

    def national(value: Column) -> Column:
        return regexp_replace(value, country, "")

    return PiiFormat(
        "phone",
        _with_boundaries(f"{north_american}|{international}"),
        lambda value: size(_extract_digits(value)).between(8, 15),
        lambda value: _with_decimal_radices(_extract_digits(national(value))),
        lambda value, digits: concat(
            regexp_extract(value, country, 0), _replace_matches(national(value), digits)
        ),
    )


def _ssn_format() -> PiiFormat:
    """An area from 001 to 899 other than 666, a group from 01 and a serial number from 0001."""

    def is_valid(parts: Column) -> Column:
        return (array_min(parts) > 0) & (parts[0] < 900) & (parts[0] != 666)

    def read(parts: Column) -> Column:
        area = parts[0] - 1 - (parts[0] > 666).cast("int")
        return make_struct(
            digits=array(area, parts[1] - 1, parts[2] - 1), radices=lit([898, 99, 9999])
        )

    def write(_value: Column, digits: Column) -> Column:
        area = digits[0] + 1 + (digits[0] >= 665).cast("int")
        return format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)

    pattern = _with_boundaries(r"\d{3}-\d{2}-\d{4}")
    return PiiFormat(
        "ssn",
        pattern,
        lambda value: is_valid(_extract_numbers(value)),
        lambda value: read(_extract_numbers(value)),
        write,
    )


def _ip_address_format() -> PiiFormat:
    """Four octets, each of which keeps its number of digits: 0 to 9, 10 to 99 or 100 to 255."""

    def least(octet: Column) -> Column:
        return when(octet < 10, 0).when(octet < 100, 10).otherwise(100)

    def read(value: Column) -> Column:
        radices = transform(
            _extract_numbers(value),
            lambda n: when(n < 10, 10).when(n < 100, 90).otherwise(156),
        )
        return make_struct(
            digits=transform(_extract_numbers(value), lambda n: n - least(n)),
            radices=radices,
        )

    def write(value: Column, digits: Column) -> Column:
        return _replace_matches(
            value,
            zip_with(
                _extract_numbers(value), digits, lambda old, digit: least(old) + digit
            ),
            "[0-9]+",
        )

    octet = r"(?:0|[1-9]\d{0,2})"
    pattern = _with_boundaries(rf"{octet}(?:\.{octet}){{3}}")
    return PiiFormat(
        "ip",
        pattern,
        lambda value: array_max(_extract_numbers(value)) < 256,
        read,
        write,
    )


def _date_format() -> PiiFormat:
    """2031-12-24, also in a timestamp, 24.12.2031 or 12/24/2031. One day gets the same pseudonym in all three."""
    rows, columns = _DAY_RADICES

    def day_number(value: Column) -> Column:
        iso = regexp_replace(
            regexp_replace(value, r"(..)\.(..)\.(.*)", "$3-$2-$1"),
            "(..)/(..)/(.*)",
            "$3-$1-$2",
        )
        return datediff(iso.try_cast("date"), lit(_FIRST_DAY))

    def read(day: Column) -> Column:
        return make_struct(
            digits=array((day / columns).cast("int"), day % columns),
            radices=lit([rows, columns]),
        )

    def write(value: Column, digits: Column) -> Column:
        day = date_add(lit(_FIRST_DAY), digits[0] * columns + digits[1])
        parts = format_string("%04d%02d%02d", F.year(day), F.month(day), F.day(day))
        layout = (
            when(value.contains("-"), "$1-$2-$3")
            .when(value.contains("."), "$3.$2.$1")
            .otherwise("$2/$3/$1")
        )
        return regexp_replace(parts, "(....)(..)(..)", layout)

    return PiiFormat(
        "date",
        _with_boundaries(
            r"\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4}", sequel=r"T\d\d:"
        ),
        lambda value: day_number(value).between(0, rows * columns - 1),
        lambda value: let(day_number(value), read),
        write,
    )


def _day_first_date_format() -> PiiFormat:
    """24/12/2031, where the first number is too high for a month. It stays so, and a leap day stays a leap day."""
    lengths = {month: calendar.monthrange(1900, month)[1] for month in range(1, 13)}
    days = [
        f"{day}/{month:02d}"
        for month, length in lengths.items()
        for day in range(13, length + 1)
    ]

    def year(value: Column) -> Column:
        return substring(value, 7, 4).cast("int")

    def is_valid(value: Column) -> Column:
        day = regexp_replace(value, "(..)/(..)/(.*)", "$3-$2-$1").try_cast("date")
        return (F.day(day) > 12) & year(value).between(1900, 2099)

    def read(value: Column) -> Column:
        place = array_position(lit(days), substring(value, 1, 5)).cast("int") - 1
        ordinary = make_struct(
            digits=array(place, year(value) - 1900), radices=lit([len(days), 200])
        )
        # The 49 leap years from 1904 on, as two digits.
        nth = ((year(value) - 1904) / 4).cast("int")
        leap = make_struct(
            digits=array((nth / 7).cast("int"), nth % 7), radices=lit([7, 7])
        )
        return when(value.startswith("29/02"), leap).otherwise(ordinary)

    def write(value: Column, digits: Column) -> Column:
        ordinary = format_string("%s/%d", lit(days)[digits[0]], 1900 + digits[1])
        leap = format_string("29/02/%d", 1904 + 4 * (7 * digits[0] + digits[1]))
        return when(value.startswith("29/02"), leap).otherwise(ordinary)

    return PiiFormat(
        "day_first_date", _with_boundaries(r"\d\d/\d\d/\d{4}"), is_valid, read, write
    )


def _email_format() -> PiiFormat:
    """All letters and digits before the top-level domain. Spellings that differ in case keep differing only in case."""
    replaced = f"[{''.join(_ALPHABETS)}](?=.*\\.)"

    def characters(value: Column) -> Column:
        return regexp_extract_all(value, lit(replaced), 0)

    def alphabet(character: Column) -> Column:
        return F.filter(lit(_ALPHABETS), lambda letters: letters.contains(character))[0]

    def read(value: Column) -> Column:
        digits = transform(
            characters(value), lambda one: position(one, alphabet(one)) - 1
        )
        return make_struct(
            digits=digits,
            radices=transform(characters(value), lambda one: F.length(alphabet(one))),
        )

    def write(value: Column, digits: Column) -> Column:
        new = zip_with(
            characters(value),
            digits,
            lambda old, digit: alphabet(old).substr(digit + 1, lit(1)),
        )
        return _replace_matches(value, new, replaced)

    local = r"[\p{L}\p{N}._%+-]"
    pattern = rf"(?<!{local}){local}{{1,64}}+@(?:[\p{{L}}\p{{N}}-]{{1,63}}+\.){{1,8}}\p{{L}}{{2,24}}+"
    return PiiFormat(
        "email", pattern, lambda value: F.length(value) <= 254, read, write
    )


def _with_boundaries(pattern: str, start: str = r"[\d+(]", sequel: str = r"\z") -> str:
    """Only where the match is no part of a longer word or dotted number, though a `sequel` may follow at once.

    Its `start` rules out most places cheaply.
    """
    return rf"(?={start})(?<![\p{{L}}\p{{N}}])(?<!\d\.)(?:{pattern})(?:(?={sequel})|(?![\p{{L}}\p{{N}}]|\.\d))"


# A value is of the first kind that it is valid as. A long number that fails the card checksum may still be an account.
PII_FORMATS = (
    _email_format(),
    _iban_format(),
    _long_number_format(
        "card", lambda value: _luhn_remainder(_extract_digits(value)) == 0
    ),
    _long_number_format(
        "account", lambda value: _luhn_remainder(_extract_digits(value)) != 0
    ),
    _ip_address_format(),
    _date_format(),
    _day_first_date_format(),
    _ssn_format(),
    _phone_format(),
)
