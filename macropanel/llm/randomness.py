"""Statistical randomness tests for encoded tokens, with false discovery rate (FDR) control."""

import math
import string
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, greatest, least, lit, log10

_DIGITS = string.digits
_LOWER = string.ascii_lowercase
_UPPER = string.ascii_uppercase
# P-values are binned on a logarithmic grid with this many steps per power of ten, down to 1e-20.
_STEPS_PER_DECADE = 20
_LAST_STEP = 20 * _STEPS_PER_DECADE


class Encoding(NamedTuple):
    """An alphabet in value order, and the minimum token length at which the tests have power."""

    name: str
    alphabet: str
    shortest: int


# Ordered by alphabet size. Letter-only and digit-only tokens must be longer to be distinguished
# from ordinary words and numbers.
ENCODINGS = (
    Encoding("decimal", _DIGITS, 32),
    Encoding("hex", _DIGITS + "abcdef", 24),
    Encoding("upper hex", _DIGITS + "ABCDEF", 24),
    Encoding("lower letters", _LOWER, 40),
    Encoding("upper letters", _UPPER, 40),
    Encoding("base32", _UPPER + "234567", 20),
    Encoding("base36", _DIGITS + _LOWER, 20),
    Encoding("upper base36", _DIGITS + _UPPER, 20),
    Encoding("letters", _UPPER + _LOWER, 32),
    Encoding("base62", _UPPER + _LOWER + _DIGITS, 20),
    Encoding("base64", _UPPER + _LOWER + _DIGITS + "+/", 20),
    Encoding("base64url", _UPPER + _LOWER + _DIGITS + "-_", 20),
)

# Symbol classes with very uneven frequencies in natural language: digits, separators, and the ten
# most common letters and the remaining letters, in both lowercase and uppercase.
_COMMON_LETTERS = "etaoinsrhl"
_RARE_LETTERS = "".join(sorted(set(_LOWER) - set(_COMMON_LETTERS)))
_SYMBOL_CLASSES = (
    _DIGITS,
    "+/-_",
    _COMMON_LETTERS,
    _RARE_LETTERS,
    _COMMON_LETTERS.upper(),
    _RARE_LETTERS.upper(),
)
_SYMBOL_TO_CLASS = {
    symbol: class_id
    for class_id, symbols in enumerate(_SYMBOL_CLASSES)
    for symbol in symbols
}


class RandomnessTestResult(NamedTuple):
    """A token's p-values under the null hypothesis that its symbols are independent and uniform."""

    uniform_symbols: float
    uniform_classes: float
    runs: float
    serial_correlation: float

    @property
    def p_value(self) -> float:
        """The Simes combined p-value, which remains valid for these positively dependent tests."""
        return min(len(self) * p / rank for rank, p in enumerate(sorted(self), start=1))


def infer_encoding(token: str) -> Encoding | None:
    """Return the encoding with the smallest alphabet that covers `token`.

    Returns None if no encoding matches or the token is shorter than that encoding's minimum.
    """
    encoding = next(
        (candidate for candidate in ENCODINGS if not token.strip(candidate.alphabet)),
        None,
    )
    return encoding if encoding and len(token) >= encoding.shortest else None


def run_randomness_tests(token: str, alphabet: str) -> RandomnessTestResult:
    """Test `token` against uniform random draws from `alphabet`, whose size must be even.

    The chi-squared test on individual symbols detects repetition. Short tokens leave most of its
    bins empty, so it is also run on symbol classes, where it detects natural language. The runs
    test splits the alphabet into lower and upper halves, and the serial correlation uses lag 1.
    """
    base, n_pairs = len(alphabet), len(token) - 1
    decode_table = bytes.maketrans(alphabet.encode(), bytes(range(base)))
    values = np.frombuffer(token.encode().translate(decode_table), np.uint8)
    observed = np.bincount(values, minlength=base)
    expected = np.full(base, len(token) / base)
    class_ids = [_SYMBOL_TO_CLASS[symbol] for symbol in alphabet]
    n_transitions = np.count_nonzero(np.diff(values >= base // 2))
    z_scores = (values - (base - 1) / 2) / math.sqrt((base**2 - 1) / 12)
    return RandomnessTestResult(
        _chi_squared_p_value(observed, expected),
        _chi_squared_p_value(
            np.bincount(class_ids, observed), np.bincount(class_ids, expected)
        ),
        _two_sided_p_value(
            max(0, abs(2 * n_transitions - n_pairs) - 1) / math.sqrt(n_pairs)
        ),
        _two_sided_p_value(z_scores[:-1] @ z_scores[1:] / math.sqrt(n_pairs)),
    )


def get_stratum(encoding: Encoding, length: int) -> str:
    """Return a token's stratum: its encoding and length bucket, with two buckets per doubling."""
    return f"{encoding.name}/{math.ceil(2 ** (math.floor(2 * math.log2(length)) / 2))}"


def compute_rejection_thresholds(p_values: DataFrame, fdr: float) -> dict[str, float]:
    """Return the inclusive Benjamini-Hochberg rejection threshold on `p_value` for each `stratum`.

    Test power grows with token length, so the false discovery rate `fdr` is controlled per stratum.
    P-values are rounded up to a grid, which preserves the guarantee and replaces a full sort with
    a histogram of bounded size.
    """
    grid_step = floor(-_STEPS_PER_DECADE * log10(greatest("p_value", lit(1e-300))))
    rounded_p_value = F.pow(
        10.0, -least(grid_step, lit(_LAST_STEP)) / _STEPS_PER_DECADE
    )
    histogram = p_values.groupBy("stratum", rounded_p_value.alias("level")).count()
    window = Window.partitionBy("stratum")
    cumulative_fraction = F.sum("count").over(window.orderBy("level")) / F.sum(
        "count"
    ).over(window)
    rejected = histogram.withColumn("bound", fdr * cumulative_fraction).filter(
        "level <= bound"
    )
    return dict(rejected.groupBy("stratum").agg(F.max("level")).collect())


def _chi_squared_p_value(observed: np.ndarray, expected: np.ndarray) -> float:
    """Approximate the upper-tail p-value (Wilson-Hilferty), skipping bins with expected count 0."""
    observed = observed[expected > 0]
    expected = expected[expected > 0]
    dof = len(expected) - 1
    if dof == 0:
        return 1.0
    reduced_chi2 = ((observed - expected) ** 2 / expected).sum() / dof
    variance = 2 / (9 * dof)
    return (
        math.erfc((reduced_chi2 ** (1 / 3) - 1 + variance) / math.sqrt(2 * variance))
        / 2
    )


def _two_sided_p_value(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))
