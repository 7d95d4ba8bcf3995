"""Integer parsing, date part extraction and overflow-checked sums."""

_PLAIN_NUMBER_PATTERN = r"r'^ *[+-]?\d+(?:\.\d*)? *\z'"
# An exponent above 9999 overflows unless the mantissa is zero.
_DECIMAL_PATTERN = (
    r"r'^ *[+-]?(?:(?:\d++\.?\d*|\.\d+)(?:[eE](?:-\d+|\+?0*\d{1,4}))?"
    r"|(?:0++\.?0*|\.0+)[eE]\+?\d+) *\z'"
)
_LONG_CARRY_PATTERN = r"r'((?:9\.?){19})[5-9]'"


def parse_integer(text: str, sql_type: str = "bigint") -> str:
    """Parse a numeric string as ``sql_type``, truncating toward zero; null if invalid or on overflow.

    Accepts a sign, fraction, exponent and surrounding spaces. Plain numbers are truncated at the
    decimal point. Others are cast via decimal, with guards for two edge cases: extreme exponents
    make the cast hang or fail, and rounding a long run of nines would carry into the integer part.
    """
    decimal = f"try_cast(regexp_replace({text}, {_LONG_CARRY_PATTERN}, '$10') AS decimal(38, 19))"
    return f"""CASE
        WHEN {text} RLIKE {_PLAIN_NUMBER_PATTERN} THEN try_cast(substring_index({text}, '.', 1) AS {sql_type})
        WHEN {text} RLIKE {_DECIMAL_PATTERN}
            THEN if(abs(double({text})) < 0.5D, 0, try_cast({decimal} AS {sql_type}))
        END"""


def extract_year(date: str) -> str:
    """Extract the year (characters 1-4) of a ``yyyy-MM-dd`` string, date or timestamp as an int."""
    return f"try_cast(substring(string({date}), 1, 4) AS int)"


def extract_month(date: str) -> str:
    """Extract the month (characters 6-7) as an int. It is not validated, so 13 is accepted."""
    return f"try_cast(substring(string({date}), 6, 2) AS int)"


def decimal_sum(amount: str) -> str:
    """Sum bigint values, or their partial sums, as ``decimal(38)``."""
    return f"sum(CAST({amount} AS decimal(38)))"


def checked_bigint(total: str) -> str:
    """A decimal total as a bigint. One that needs more than 64 bits fails the job, and is named."""
    overflows = f"{total} NOT BETWEEN {-(2**63)}BD AND {2**63 - 1}BD"
    return f"if({overflows}, {overflow_error('total', total)}, try_cast({total} AS bigint))"


def overflow_error(name: str, amount: str) -> str:
    """Build a ``raise_error`` expression that reports the value that overflowed bigint."""
    return (
        f"raise_error('the {name} ' || string({amount}) || ' needs more than 64 bits')"
    )


def checked_sum(amount: str) -> str:
    """Sum amounts to a bigint, failing the job on overflow."""
    return checked_bigint(decimal_sum(amount))
