"""Tests for imputation values, clip bounds and scalers on edge-case distributions, with varying blocks per group."""

import numpy as np
import pandas as pd
import pytest

from doorpulse.operators.scaling import BRACKET_WIDTH, Scaling
from tests.comparing import assert_same_rows
from tests.made_up import table

N_ROWS = 6000


def make_edge_case_columns() -> pd.DataFrame:
    rng = np.random.default_rng(0)
    return pd.DataFrame(
        {
            "ascending": np.arange(N_ROWS, dtype=float),
            "heavy_tail": rng.pareto(0.8, N_ROWS),
            "far_from_zero": 1e6 + rng.normal(size=N_ROWS),
            "two_values": np.arange(N_ROWS) % 2 * 1.0,
            "nearly_constant": np.where(np.arange(N_ROWS) < 5, 3.0, 10.95),
            "constant": np.full(N_ROWS, 0.5),
            "three_values": np.concatenate(
                [[1.0, 2.0, 9.0], np.full(N_ROWS - 3, np.inf)]
            ),
            "absent": np.full(N_ROWS, np.nan),
        }
    )


def expected_statistics(feature: str, values: pd.Series) -> dict:
    values = values.where(np.isfinite(values))
    stats = dict.fromkeys(("median", "clip_low", "clip_high", "center", "scale"))
    if values.notna().any():
        imputed = values.fillna(values.median())
        if imputed.nunique() > 1:
            stats |= {
                "clip_low": imputed.mean() - 3 * imputed.std(),
                "clip_high": imputed.mean() + 3 * imputed.std(),
            }
        clipped = imputed.clip(stats["clip_low"], stats["clip_high"])
        stats |= {
            "median": values.median(),
            "center": clipped.mean(),
            "scale": clipped.std(ddof=0) or 1.0,
        }
    counts = {
        "model_id": "unified_open",
        "feature": feature,
        "n_samples": N_ROWS,
        "n_missing": int(values.isna().sum()),
    }
    return counts | {
        key: None if value is None else float(value) for key, value in stats.items()
    }


@pytest.mark.parametrize(
    "block_rows, bracket_width",
    [(N_ROWS, BRACKET_WIDTH), (3000, BRACKET_WIDTH), (100, BRACKET_WIDTH), (100, 0)],
    ids=["one block", "8 blocks", "240 blocks", "brackets that miss"],
)
def test_statistics_match_pandas(spark, limit, monkeypatch, block_rows, bracket_width):
    limit(block_rows=block_rows)
    monkeypatch.setattr("doorpulse.operators.scaling.BRACKET_WIDTH", bracket_width)
    columns = make_edge_case_columns()
    rows = columns.assign(model_id="unified_open", row_id=range(N_ROWS)).to_dict(
        "records"
    )
    schema = "model_id string, row_id bigint, " + ", ".join(
        f"{name} double" for name in columns
    )

    actual = Scaling(table(spark, rows, schema), list(columns)).statistics()
    assert_same_rows(
        actual,
        [expected_statistics(*column) for column in columns.items()],
        ["feature"],
    )
