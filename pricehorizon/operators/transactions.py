"""Monthly price series and indicators from sparse transactions."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from pricehorizon.columns import HORIZON, MONTH, PRICE, TARGET_RETURN
from pricehorizon.functions import indicators
from pricehorizon.operators.features import add_features, window_feature
from pricehorizon.operators.monthly import add_missing_months, compute_monthly_means
from pricehorizon.runtime import spread

# Means of identical amounts can differ by floating-point error; treat a range below this as constant.
_FLAT_RANGE_TOLERANCE = 1e-6

_INDICATORS = (
    *(
        window_feature(f"return_{months}m", indicators.growth, PRICE, months)
        for months in (1, 3)
    ),
    window_feature("vol_6m", indicators.rolling_deviation, "return_1m", 6),
    window_feature(
        "zscore_12m",
        partial(indicators.rolling_zscore, min_span=_FLAT_RANGE_TOLERANCE),
        PRICE,
        12,
    ),
    window_feature(TARGET_RETURN, indicators.future_growth, PRICE, HORIZON),
)


def compute_price_indicators(
    df: DataFrame, keys: Sequence[str], time_col: str, amount_col: str
) -> DataFrame:
    """Compute gap-filled monthly mean prices per key, with returns, volatility, z-score and the three-month target."""
    valid_df = df.dropna(subset=[*keys, time_col, amount_col])
    # Missing months are added after the shuffle, so shuffle size underestimates how much each task has to sort.
    monthly_df = add_missing_months(
        spread(
            compute_monthly_means(valid_df, keys, time_col, amount_col),
            keys,
            df.count(),
        ),
        keys,
    )
    prices_df = monthly_df.selectExpr(
        *keys, MONTH, f"mean_value AS {PRICE}", "is_added AS is_filled"
    )
    return add_features(prices_df, keys, _INDICATORS)
