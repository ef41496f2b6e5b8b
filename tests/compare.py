"""Row comparison of a Spark result with a DuckDB result, keyed and with float tolerance."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item"):
        return v.item()
    return v


def records(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    df = df[cols].astype(object).where(df[cols].notna(), None)
    return [tuple(_norm(v) for v in row) for row in df.itertuples(index=False, name=None)]


def assert_same_rows(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, keys: list[str],
                     rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    cols = list(spark_pdf.columns)
    assert list(duck_pdf.columns) == cols, (list(duck_pdf.columns), cols)
    assert len(spark_pdf) == len(duck_pdf), (len(spark_pdf), len(duck_pdf))
    key_idx = [cols.index(k) for k in keys]

    def key(r):
        return tuple((v is None, str(v)) for v in (r[i] for i in key_idx))

    a = sorted(records(spark_pdf, cols), key=key)
    b = sorted(records(duck_pdf, cols), key=key)
    for ra, rb in zip(a, b):
        for c, va, vb in zip(cols, ra, rb):
            if isinstance(va, float) or isinstance(vb, float):
                ok = (va is None and vb is None) or (
                    va is not None and vb is not None and math.isclose(float(va), float(vb), rel_tol=rel,
                                                                       abs_tol=abs_tol))
            else:
                ok = va == vb
            assert ok, f"column {c}: spark={va!r} duckdb={vb!r} in row spark={ra} duckdb={rb}"
