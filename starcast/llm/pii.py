"""Format-preserving pseudonymization of PII in Spark SQL.

Candidates are matched by regex and then validated by check digits, numeric ranges or date parsing. A keyed permutation
maps each valid value to another valid value of the same type, length and punctuation. Equal values therefore get the
same pseudonym in every document, without a lookup table or a shuffle, and distinct values never collide.

This is not anonymization: pseudonyms can be reversed with the secret, or with its digest, which appears in the query
plan. The permutation can also have fixed points: for a format with N possible values, about 1 in N is unchanged.
"""

from collections.abc import Callable, Sequence
from datetime import date
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    coalesce,
    col,
    concat,
    conv,
    date_add,
    date_format,
    datediff,
    floor,
    format_string,
    left,
    lit,
    lower,
    lpad,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
    zip_with,
)

from starcast.llm.columns import bound
from starcast.llm.feistel import FeistelCipher, interleave

# Dates are permuted among the 17 * 4297 days of the years 1900 to 2099.
FIRST_DAY = date(1900, 1, 1)
DAY_RADICES = (17, 4297)

# Slash-separated dates are parsed month-first, unless the first number cannot be a month.
DAY_FIRST_PATTERN = r"(1[3-9]|[23]\d)/(\d\d)/(\d{4})"

# Three in five days fall after the 12th, so this many cycle-walking steps all miss with probability below 10 ** -25.
MAX_DATE_CYCLE_WALKS = 64

# Supported date formats: (regex, replacement that reorders its groups to year-month-day, Spark datetime pattern).
DATE_FORMATS = (
    (r"(\d{4})-(\d\d)-(\d\d)", "$1-$2-$3", "yyyy-MM-dd"),
    (r"(\d{4})/(\d\d)/(\d\d)", "$1-$2-$3", "yyyy/MM/dd"),
    (DAY_FIRST_PATTERN, "$3-$2-$1", "dd/MM/yyyy"),
    (r"(\d\d)/(\d\d)/(\d{4})", "$3-$1-$2", "MM/dd/yyyy"),
    (r"(\d\d)\.(\d\d)\.(\d{4})", "$3-$2-$1", "dd.MM.yyyy"),
)

# Country codes by IBAN length (ISO 13616).
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

_ACCENTED = "àáâãäåæçèéêëìíîïñòóôõöøùúûüý"
_MAILBOX_ALPHABETS = (
    digits,
    ascii_lowercase,
    ascii_uppercase,
    _ACCENTED,
    _ACCENTED.upper(),
)
# Letters are split after f, so that a hexadecimal token stays hexadecimal.
_TOKEN_ALPHABETS = (
    digits,
    ascii_lowercase[:6],
    ascii_lowercase[6:],
    ascii_uppercase[:6],
    ascii_uppercase[6:],
)
_HEX_LETTERS = (ascii_lowercase[:6], ascii_uppercase[:6])
# Tokens are detected by a preceding label or by a well-known API key prefix.
_KEY_PREFIXES = r"AKIA|gh[oprsu]_|github_pat_|xox[abprs]-|[rs]k_(?:live|test)_"
_TOKEN_LABEL_PATTERN = (
    rf"""(?:(?i:token|secret|password|api[_-]?key)["']? ?[=:] ?["']?|{_KEY_PREFIXES})"""
)


def _luhn_sum(number: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        product = digit.cast("int") * (position % 2 + 1)
        return when(product > 9, product - 9).otherwise(product)

    reversed_digits = reverse(regexp_extract_all(number, lit(r"\d"), 0))
    return aggregate(
        transform(reversed_digits, weight_digit),
        lit(0),
        lambda total, term: total + term,
    )


def _pseudonymize_card(value: Column, cipher: FeistelCipher) -> Column:
    def append_check_digit(payload: Column) -> Column:
        return concat(
            payload, pmod(-_luhn_sum(concat(payload, lit("0"))), lit(10)).cast("string")
        )

    payload = cipher.characters(left(value, F.length(value) - 1), [digits], lit("card"))
    return when(_luhn_sum(value) % 10 == 0, bound(payload, append_check_digit))


def _pseudonymize_iban(value: Column, cipher: FeistelCipher) -> Column:
    country = substring(value, 1, 2)
    account = substring(value, 5, 50)

    def update_mod97(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    def build_iban(bban: Column) -> Column:
        characters = regexp_extract_all(concat(bban, country, lit("00")), lit(r"\w"), 0)
        check_digits = 98 - aggregate(characters, lit(0), update_mod97)
        return concat(country, lpad(check_digits.cast("string"), 2, "0"), bban)

    permuted = cipher.characters(
        account, [digits, ascii_uppercase], concat(lit("iban "), country)
    )
    return when(build_iban(account) == value, bound(permuted, build_iban))


def _build_iban_pattern() -> str:
    """Build the IBAN regex. Only the country's length separates a space-grouped IBAN from a following number."""

    def build_grouped_pattern(length: int, countries: str) -> str:
        num_groups, remainder = divmod(length - 4, 4)
        last_group = rf" [A-Z\d]{{{remainder}}}" if remainder else ""
        return rf"(?:{'|'.join(countries.split())})\d\d(?: [A-Z\d]{{4}}){{{num_groups}}}{last_group}"

    country_pattern = "|".join(
        build_grouped_pattern(length, countries)
        for length, countries in IBAN_LENGTHS.items()
    )
    fallback_pattern = (
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)"
    )
    return rf"(?=[A-Z]{{2}}\d\d)(?:{country_pattern}|{fallback_pattern})(?![A-Za-z])"


def _pseudonymize_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Permute an SSN within the valid ranges: area 001-899 except 666, group 01-99 and serial 0001-9999."""
    area, group, serial = (
        split(value, "-")[position].cast("int") for position in range(3)
    )

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + 1 + (permuted[0] >= 665).cast("int")
        return format_string(
            "%03d-%02d-%04d", new_area, permuted[1] + 1, permuted[2] + 1
        )

    symbols = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return when(
        is_valid,
        bound(cipher.symbols(symbols, lit([898, 99, 9999]), lit("ssn")), format_ssn),
    )


def _pseudonymize_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a phone number of 8 to 15 digits, preserving up to two leading digits of the country code."""
    country = regexp_extract(value, r"^\+([17]|\d\d)", 0)
    national = cipher.characters(
        substring(value, F.length(country) + 1, 50), [digits], lit("phone")
    )
    return when(
        regexp_count(value, lit(r"\d")).between(8, 15), concat(country, national)
    )


def _pseudonymize_ipv4(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""
    octets = split(value, r"\.")
    lower_bounds = transform(
        octets, lambda octet: lit([0, 10, 100])[F.length(octet) - 1]
    )
    radices = transform(octets, lambda octet: lit([10, 90, 156])[F.length(octet) - 1])
    symbols = zip_with(octets, lower_bounds, lambda octet, low: octet.cast("int") - low)
    in_range = zip_with(
        symbols, radices, lambda symbol, radix: (symbol >= 0) & (symbol < radix)
    )
    permuted = zip_with(
        cipher.symbols(symbols, radices, lit("ipv4")),
        lower_bounds,
        lambda symbol, low: symbol + low,
    )
    return when(array_min(in_range), array_join(permuted.cast("array<string>"), "."))


def _pseudonymize_ipv6(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an IPv6 address, preserving the first group and all zeros so compressed and expanded forms agree."""
    num_groups = regexp_count(value, lit("[^:]+"))
    num_gaps = regexp_count(value, lit("::"))
    suffix = cipher.characters(
        substring(value, 5, 50), [digits[1:], *_HEX_LETTERS], lit("ipv6")
    )
    return when(
        (num_gaps == 0) & (num_groups == 8) | (num_gaps == 1) & (num_groups < 8),
        concat(substring(value, 1, 4), suffix),
    )


def _pseudonymize_mac(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a MAC address consistently, regardless of letter case or separator (colon or hyphen)."""
    has_mixed_separators = value.contains(":") & value.contains("-")
    return when(
        ~has_mixed_separators,
        cipher.characters(value, [digits, *_HEX_LETTERS], lit("mac")),
    )


def _pseudonymize_date(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a date consistently across formats, with one exception.

    Dates matching ``DAY_FIRST_PATTERN`` are cycle-walked until the day exceeds 12, so they never parse as month-first.
    """
    high_radix, low_radix = DAY_RADICES

    def offset_to_date(offset: Column) -> Column:
        return date_add(lit(FIRST_DAY), offset)

    def cycle_walk(offset: Column, step: Column) -> Column:
        symbols = cipher.symbols(
            array(floor(offset / low_radix), offset % low_radix),
            lit([high_radix, low_radix]),
            lit("date"),
        )
        next_offset = bound(
            symbols, lambda pair: (pair[0] * low_radix + pair[1]).cast("int")
        )
        return when(
            (step > 1) & (F.day(offset_to_date(offset)) > 12), offset
        ).otherwise(next_offset)

    def permute_date(offset: Column) -> Column:
        steps = sequence(
            lit(1),
            when(value.rlike(DAY_FIRST_PATTERN), MAX_DATE_CYCLE_WALKS).otherwise(1),
        )
        return when(
            offset.between(0, high_radix * low_radix - 1),
            bound(offset_to_date(aggregate(steps, offset, cycle_walk)), format_date),
        )

    def format_date(day: Column) -> Column:
        return coalesce(
            *(
                when(value.rlike(pattern), date_format(day, fmt))
                for pattern, _, fmt in DATE_FORMATS
            )
        )

    iso_dates = (
        when(value.rlike(pattern), regexp_replace(value, pattern, repl))
        for pattern, repl, _ in DATE_FORMATS
    )
    return bound(
        datediff(coalesce(*iso_dates).try_cast("date"), lit(FIRST_DAY)), permute_date
    )


def _pseudonymize_email(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize the Latin letters and digits in the local part of an email address, preserving the domain."""
    mailbox = substring_index(value, "@", 1)
    domain = concat(lit("@"), substring_index(value, "@", -1))
    return concat(cipher.characters(mailbox, _MAILBOX_ALPHABETS, lower(domain)), domain)


def _pseudonymize_token(value: Column, cipher: FeistelCipher) -> Column:
    label = regexp_extract(value, f"^{_TOKEN_LABEL_PATTERN}", 0)
    token = substring(value, F.length(label) + 1, F.length(value))
    return concat(label, cipher.characters(token, _TOKEN_ALPHABETS, lit("token")))


class PiiType(NamedTuple):
    """A PII type, with its detection regex and a pseudonymization function that returns null for invalid values."""

    name: str
    pattern: str
    pseudonym: Callable[[Column, FeistelCipher], Column]


# All quantifiers are bounded to keep matching time linear in the text length.
PII_TYPES = (
    PiiType(
        "email",
        r"[\p{L}\d._%+-]{1,64}+@(?:[\p{L}\d-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    PiiType("token", _TOKEN_LABEL_PATTERN + r"[\w-]{16,512}+", _pseudonymize_token),
    PiiType("iban", _build_iban_pattern(), _pseudonymize_iban),
    PiiType(
        "card",
        r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})(?![A-Za-z])",
        _pseudonymize_card,
    ),
    PiiType("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    PiiType(
        "date", "|".join(pattern for pattern, _, _ in DATE_FORMATS), _pseudonymize_date
    ),
    PiiType("ipv4", r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymize_ipv4),
    PiiType(
        "ipv6",
        r"(?i:(?:[23][\da-f]|f[c-e])[\da-f]{2}(?:::?[\da-f]{1,4}){2,7}(?![a-z]|:[\da-f:]))",
        _pseudonymize_ipv6,
    ),
    PiiType(
        "mac",
        r"(?i:[\da-f]{2}(?<![:-]\w\w[:-]\w\w)(?:[:-][\da-f]{2}){5}(?![a-z]|[:-][\da-f]))",
        _pseudonymize_mac,
    ),
    PiiType(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+(?:[17]|[2-689]\d\d?)(?: ?\(\d{1,4}\))?(?:[ -]?\d){6,12}",
        _pseudonymize_phone,
    ),
)

# No PII_TYPES match starts with a short plain word, except in an assignment. One lookahead avoids trying every pattern.
_NOT_PLAIN_WORD_LOOKAHEAD = r"(?!\p{L}{0,19}+[,.]? (?![=:]))"


def pseudonymize(
    docs: DataFrame,
    secret: str,
    pii_types: Sequence[PiiType] = PII_TYPES,
    report: str | None = None,
) -> DataFrame:
    """Replace valid values of ``pii_types`` in ``text`` with pseudonyms, preserving its length and all other content.

    ``report`` names a column to add or replace, listing each (kind, pseudonym) in order. Overlapping matches are
    resolved by start position, then by order in ``pii_types``. Null texts stay null with an empty report, and long
    texts are not truncated. Rows are processed independently, so duplicates stay identical. Other columns are unchanged.
    """
    return _replace_pii(docs, FeistelCipher(secret), pii_types, report)


def depseudonymize(
    docs: DataFrame, secret: str, pii_types: Sequence[PiiType] = PII_TYPES
) -> DataFrame:
    """Reverse :func:`pseudonymize`, given the same secret and PII types."""
    return _replace_pii(docs, FeistelCipher(secret, inverse=True), pii_types, None)


def _replace_pii(
    docs: DataFrame,
    cipher: FeistelCipher,
    pii_types: Sequence[PiiType],
    report: str | None,
) -> DataFrame:
    lookahead = _NOT_PLAIN_WORD_LOOKAHEAD if set(pii_types) <= set(PII_TYPES) else ""
    # A candidate must not be part of a longer word or a dotted number.
    candidate_pattern = rf"(?<![A-Za-z\d]){lookahead}(?<!\d\.)(?:{'|'.join(pii_type.pattern for pii_type in pii_types)})(?!\.?\d)"

    def classify_candidate(value: Column) -> Column:
        def match_type(pii_type: PiiType) -> Column:
            fields = lit(pii_type.name).alias("kind"), pii_type.pseudonym(
                value, cipher
            ).alias("pseudonym")
            return when(
                value.rlike(f"^(?:{pii_type.pattern})$"),
                struct(*fields, value.alias("value")),
            )

        return coalesce(*map(match_type, pii_types))

    matches = transform(
        regexp_extract_all("text", lit(candidate_pattern), 0), classify_candidate
    )
    rows = docs.select(
        struct("*").alias("row"), coalesce(matches, array()).alias("found")
    )
    replacements = transform(
        "found", lambda match: coalesce(match["pseudonym"], match["value"])
    )
    rewritten_text = interleave(split("row.text", candidate_pattern), replacements)
    row = col("row").withField(
        "text", when(size("found") > 0, rewritten_text).otherwise(col("row.text"))
    )
    if report:
        valid_matches = F.filter("found", lambda match: match["pseudonym"].isNotNull())
        row = row.withField(
            report, transform(valid_matches, lambda match: match.dropFields("value"))
        )
    return rows.select(row.alias("row")).select("row.*")
