"""A battery of tests for whether a token was drawn at random, with built-in functions only."""

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The alphabets in which keys are written, smallest first.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
    "base64url": "-_" + digits + ascii_uppercase + ascii_lowercase,
}

_CHARACTER_CLASSES = ["[A-Z]", "[a-z]", "[^A-Za-z]"]

# P-values are rounded up to a power of 2 ** (1 / _STEPS) to be counted in a table of fixed size.
_STEPS = 8
_MIN_P_VALUE = 2.0**-64


def with_randomness_scores(rows: DataFrame) -> DataFrame:
    """Add ``encoding`` and ``p_value`` to rows with a ``token``.

    The encoding is the smallest alphabet that holds the token. The p-value says how likely a token
    drawn at random from that alphabet is to look as regular as this one. Both are null for a token
    that fits no alphabet, and for a plain number or a word in one case.
    """
    token = F.col("token")
    alphabet = F.col("alphabet")
    fits = [
        F.when(token.rlike(f"^[{chars}]+$"), name) for name, chars in ENCODINGS.items()
    ]
    is_plain = token.rlike("^(?:[0-9]+|[A-Z]+|[a-z]+|.)$")
    alphabets = F.create_map(
        *(F.lit(part) for entry in ENCODINGS.items() for part in entry)
    )
    symbols = F.transform(F.split(token, ""), lambda char: F.instr(alphabet, char) - 1)
    tests = {
        "uniformity": _uniformity_score(token, alphabet),
        "class_balance": _class_balance_score(token, alphabet),
        "runs": _runs_test_score(F.col("symbols"), F.length(alphabet)),
        "serial_correlation": _serial_correlation_score(
            F.col("symbols"), F.length(alphabet)
        ),
    }
    return (
        rows.withColumn("encoding", F.when(~is_plain, F.coalesce(*fits)))
        .withColumn("alphabet", F.try_element_at(alphabets, F.col("encoding")))
        .withColumn("symbols", F.when(alphabet.isNotNull(), symbols))
        .withColumns(tests)
        .withColumn("evidence", _fisher_statistic())
        .select(
            *rows.columns,
            "encoding",
            _combined_p_value(F.col("evidence")).alias("p_value"),
        )
    )


def filter_random_tokens(tested: DataFrame, false_discovery_rate: float) -> DataFrame:
    """The rows with ``token_hash``, ``length``, ``encoding`` and ``p_value`` that look random.

    A token is dismissed as regular by the Benjamini-Hochberg rule, so of the dismissed tokens about
    ``false_discovery_rate`` at most are in truth random. The tests gain power with length, so the
    rule is applied to each encoding and class of lengths by itself: a flood of long, plainly
    regular tokens does not raise the bar for short ones. Copies of a token count once.
    """
    stratum = ["encoding", "length_class"]
    binned = tested.filter(F.col("encoding").isNotNull()).withColumns(
        {
            "length_class": F.floor(2 * F.log2("length")),
            "step": F.ceil(_STEPS * F.log2(F.greatest("p_value", F.lit(_MIN_P_VALUE)))),
        }
    )
    counts = binned.groupBy(*stratum, "step").agg(
        F.count_distinct("token_hash").alias("tokens")
    )
    among = Window.partitionBy(*stratum)
    share = F.sum("tokens").over(among.orderBy("step")) / F.sum("tokens").over(among)
    is_dismissed = F.pow(2.0, F.col("step") / _STEPS) <= false_discovery_rate * share
    # At most 8 encodings times 62 classes of length.
    cutoffs = (
        counts.withColumn("cutoff", F.when(is_dismissed, F.col("step")))
        .groupBy(*stratum)
        .agg(F.max("cutoff").alias("cutoff"))
    )
    judged = binned.join(F.broadcast(cutoffs), stratum)
    return judged.filter("cutoff IS NULL OR step > cutoff").select(*tested.columns)


def _uniformity_score(token: Column, alphabet: Column) -> Column:
    """Chi-squared over the alphabet's symbols, as a normal score."""
    n = F.length(token).cast("double")
    m = F.length(alphabet)
    squares = F.transform(
        F.split(alphabet, ""), lambda char: (n - F.length(F.replace(token, char))) ** 2
    )
    return _chi_squared_to_z_score(_array_sum(squares) * m / n - n, m - 1)


def _class_balance_score(token: Column, alphabet: Column) -> Column:
    """Chi-squared over capitals, small letters and the rest, which tells more on short tokens."""
    statistic, cells = F.lit(0.0), F.lit(0)
    for members in map(F.lit, _CHARACTER_CLASSES):
        size = F.regexp_count(alphabet, members)
        expected = F.length(token) * (size / F.length(alphabet))
        excess = F.regexp_count(token, members) - expected
        statistic += F.coalesce(F.try_divide(excess**2, expected), F.lit(0.0))
        cells += (size > 0).cast("int")
    return _chi_squared_to_z_score(statistic, cells - 1)


def _runs_test_score(symbols: Column, m: Column) -> Column:
    """How far the number of runs in either half of the alphabet is from that of coin tosses."""
    before, after = _adjacent_pairs(symbols)
    crossings = F.zip_with(
        before, after, lambda a, b: ((a * 2 < m) != (b * 2 < m)).cast("int")
    )
    steps = F.size(symbols) - 1
    return F.abs(2 * _array_sum(crossings) - steps) / F.sqrt(steps)


def _serial_correlation_score(symbols: Column, m: Column) -> Column:
    """How far the correlation of each symbol with the next is from zero."""
    mean, variance = (m - 1) / 2, (m * m - 1) / 12
    products = F.zip_with(
        *_adjacent_pairs(symbols), lambda a, b: (a - mean) * (b - mean)
    )
    return F.abs(_array_sum(products)) / variance / F.sqrt(F.size(symbols) - 1)


def _fisher_statistic() -> Column:
    """Minus the summed logarithms of the four tests' p-values."""
    p_values = [
        _normal_tail(F.col("uniformity")),
        _normal_tail(F.col("class_balance")),
        2 * _normal_tail(F.col("runs")),
        2 * _normal_tail(F.col("serial_correlation")),
    ]
    return -sum(F.log(p + _MIN_P_VALUE) for p in p_values)


def _combined_p_value(evidence: Column) -> Column:
    """Fisher's combination. The four tests overlap, and by Brown's rule they count as three."""
    scaled = 0.75 * evidence
    return F.exp(-scaled) * (1 + scaled + scaled**2 / 2)


def _chi_squared_to_z_score(chi_squared: Column, freedom: Column) -> Column:
    """The cube-root transformation of Wilson and Hilferty."""
    variance = 2 / (9 * freedom)
    return (F.cbrt(chi_squared / freedom) - 1 + variance) / F.sqrt(variance)


def _normal_tail(score: Column) -> Column:
    """The chance of a greater normal score, by the formula of Börjesson and Sundberg."""
    z = F.abs(score)
    density = F.exp(-z * z / 2) / F.sqrt(2 * F.pi())
    tail = density / (0.661 * z + 0.339 * F.sqrt(z * z + 5.51))
    return F.when(score < 0, 1 - tail).otherwise(tail)


def _adjacent_pairs(symbols: Column) -> tuple[Column, Column]:
    steps = F.size(symbols) - 1
    return F.slice(symbols, 1, steps), F.slice(symbols, 2, steps)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)
