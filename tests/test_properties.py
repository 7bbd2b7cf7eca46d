"""Property tests: indicators of random series against pandas formulas."""

from __future__ import annotations

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketbars.functions.columns import display_symbol
from marketbars.plans import history
from tables import history_rows, write_tables

prices = st.lists(
    st.one_of(st.just(0.0), st.floats(min_value=0.001, max_value=1e6, allow_nan=False)),
    min_size=1, max_size=45)


def _pct(cur: pd.Series, prev: pd.Series) -> pd.Series:
    with np.errstate(divide="ignore", invalid="ignore"):
        out = (cur / prev - 1) * 100
    return out.where(prev.notna() & (prev != 0), 0.0)


@settings(max_examples=6, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(closes=prices, data=st.data())
def test_indicators_match_pandas(spark, closes, data):
    import tempfile
    volumes = data.draw(st.lists(st.sampled_from([0.0, 1.0, 2.5, 100.0]),
                                 min_size=len(closes), max_size=len(closes)))
    rows = history_rows("QIRNUSDT_ohlcv.csv", closes, volumes=volumes, symbol="QIRN/USDT")
    folder = write_tables(spark, tempfile.mkdtemp(prefix="prop-"), price_history=rows)
    got = history.technical_features(spark, folder, chunk_seconds=3 * 3600).orderBy("ts").toPandas()
    c, v = pd.Series(closes, dtype=float), pd.Series(volumes, dtype=float)
    want = {
        "price_change": c.diff().fillna(0.0),
        "price_change_pct": _pct(c, c.shift(1)),
        "ma_5": c.rolling(5, min_periods=1).mean(),
        "ma_10": c.rolling(10, min_periods=1).mean(),
        "ma_20": c.rolling(20, min_periods=1).mean(),
        "volatility": c.rolling(5, min_periods=1).std(ddof=1).fillna(0.0),
        "volume_ma": v.rolling(5, min_periods=1).mean(),
        "volume_change": _pct(v, v.shift(1)),
    }
    assert len(got) == len(closes)
    for name, series in want.items():
        np.testing.assert_allclose(got[name].to_numpy(), series.to_numpy(), rtol=1e-7, atol=1e-6,
                                   err_msg=name)


@settings(max_examples=3, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(st.text(alphabet="ABCDSTU/0129 u​／", max_size=12), min_size=1,
                      max_size=60))
def test_display_symbol_is_idempotent(spark, texts):
    # Made-up symbol texts, with blanks, a zero-width space and a full-width slash.
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select("s", display_symbol("s").alias("once")).select(
        "s", "once", display_symbol("once").alias("twice")).collect()
    for r in rows:
        assert r["once"] == r["twice"]
        if not r["s"].endswith("USDT"):
            assert r["once"] == r["s"]

