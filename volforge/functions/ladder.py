"""Fixed vocabularies of the quote data: strike ladder, defaults and catalog years."""

from __future__ import annotations

# The thirteen strike labels a surface can place, with their dollar offset from
# at-the-money, from the lowest strike to the highest ($0.25 steps).
STRIKE_LADDER: tuple[tuple[str, float], ...] = (
    ("ATM - $1.00", -1.00),
    ("ATM - $0.75", -0.75),
    ("ATM - $0.50", -0.50),
    ("ATM - $0.25", -0.25),
    ("ATM", 0.00),
    ("ATM + $0.25", 0.25),
    ("ATM + $0.50", 0.50),
    ("ATM + $0.75", 0.75),
    ("ATM + $1.00", 1.00),
    ("ATM + $1.25", 1.25),
    ("ATM + $1.50", 1.50),
    ("ATM + $1.75", 1.75),
    ("ATM + $2.00", 2.00),
)

LADDER_LABELS: tuple[str, ...] = tuple(label for label, _ in STRIKE_LADDER)

# The strikes an extract takes when none are asked for: the first eight labels.
DEFAULT_STRIKES: tuple[str, ...] = LADDER_LABELS[:8]

# Type label of historical (EWMA) volatility rows and the Call/Put value they carry.
HIST_TYPE = "HIST"
EWMA_SIDE = "EWMA"

# Series name used when no contract month splits the EWMA rows.
SINGLE_SERIES = "EWMA_Volatility"

# Years a run may ask for, and the rolling-window bounds and default.
CATALOG_YEARS: tuple[int, ...] = tuple(range(2014, 2026))
MIN_WINDOW, MAX_WINDOW, DEFAULT_WINDOW = 5, 60, 21

# Header names an archive file needs for the strike extract and the surfaces.
REQUIRED_COLUMNS: tuple[str, ...] = ("Basis", "Type", "Curve_Date")


def moneyness_column_name(offset: float) -> str:
    """Wide-table column name of a moneyness level: -0.25 -> m_neg_025, 0 -> m_000."""
    cents = int(round(abs(offset) * 100))
    if cents == 0:
        return "m_000"
    sign = "neg" if offset < 0 else "pos"
    return f"m_{sign}_{cents:03d}"


WIDE_COLUMNS: tuple[tuple[str, float], ...] = tuple(
    (moneyness_column_name(offset), offset) for _, offset in STRIKE_LADDER
)
