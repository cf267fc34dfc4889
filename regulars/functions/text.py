"""Unicode-aware text cleaning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = r"\p{IsWhite_Space}"
# The lookbehind keeps matching linear-time on strings with long runs of internal whitespace.
_OUTER_SPACE = rf"\A{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z"
_MAX_BIGINT_DIGITS = 18


def trim_space(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; SQL `trim` only removes ASCII spaces."""
    return F.regexp_replace(text, _OUTER_SPACE, "")


def title_case(text: Column | str) -> Column:
    """Capitalise every run of cased letters: 'old-TOWN' becomes 'Old-Town'.

    `initcap` only treats spaces as word boundaries, so it misses hyphens and apostrophes.
    """

    def capitalise(token: Column) -> Column:
        capitalised = F.concat(
            F.upper(F.substring(token, 1, 1)), F.lower(F.substr(token, F.lit(2)))
        )
        return F.when(token.rlike(r"\A\p{LC}"), capitalised).otherwise(token)

    tokens = F.regexp_extract_all(text, F.lit(r"\p{LC}++|\P{LC}++"), 0)
    return F.array_join(F.transform(tokens, capitalise), "")


def digits_as_number(text: Column | str) -> Column:
    """Parse all ASCII digits in a string as one bigint; null if there are none or more than 18."""
    digits = F.regexp_replace(text, "[^0-9]+", "")
    return F.when(F.length(digits) <= _MAX_BIGINT_DIGITS, digits.try_cast("bigint"))


def plain_decimal(text: Column | str) -> Column:
    """Parse a string like '4' or ' 4.2 ' as a double; null for signs, exponents, commas or words."""
    return F.regexp_extract(text, r"\A *+([0-9]++(?:\.[0-9]++)?) *+\z", 1).try_cast(
        "double"
    )


def email_address(text: Column | str) -> Column:
    """Return the trimmed string if it looks like a single email address, otherwise null."""
    address = F.trim(text)
    return F.when(address.rlike(r"\A[^@ ]++@[^@ ]++\z"), address)
