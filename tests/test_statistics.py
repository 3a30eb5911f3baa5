"""Chi-square battery checked against a plain-Python recomputation."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from regcoda.plans import statistics
from tests.conftest import data


def chi2_sf(x: float, dof: int) -> float:
    """Upper tail of chi-square with integer dof from closed forms (erfc and the dof + 2 recurrence)."""
    if x <= 0:
        return 1.0
    if dof % 2 == 0:
        term, total = 1.0, 1.0
        for i in range(1, dof // 2):
            term *= (x / 2) / i
            total += term
        return math.exp(-x / 2) * total
    q = math.erfc(math.sqrt(x / 2))
    k = 1
    while k < dof:
        q += math.exp((k / 2) * math.log(x / 2) - x / 2 - math.lgamma(k / 2 + 1))
        k += 2
    return q


def brute_chi2(pairs: list[tuple[str, str]]) -> dict:
    pairs = [(a, b) for a, b in pairs if a is not None and b is not None]
    n = len(pairs)
    rows, cols = Counter(a for a, _ in pairs), Counter(b for _, b in pairs)
    obs = Counter(pairs)
    r, c = len(rows), len(cols)
    dof = (r - 1) * (c - 1)
    exp = {(a, b): rows[a] * cols[b] / n for a in rows for b in cols}
    if min(r, c) <= 1:
        chi2 = v = p = None
    else:
        if dof == 1:
            chi2 = sum(max(abs(obs[k] - e) - 0.5, 0.0) ** 2 / e for k, e in exp.items())
        else:
            chi2 = sum((obs[k] - e) ** 2 / e for k, e in exp.items())
        v = math.sqrt(chi2 / (n * (min(r, c) - 1)))
        p = chi2_sf(chi2, dof)
    return {"chi2": chi2, "df": dof, "p": p, "v": v, "n": n, "min_exp": min(exp.values()),
            "cells_lt5": sum(1 for e in exp.values() if e < 5)}


def close(a, b, rel=1e-9, abs_=1e-12):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_chi2_battery_matches_recomputation(spark, sf):
    base = data(sf)
    got = {r["test"]: r for r in statistics.chi2_battery(spark, base).collect()}
    clean = statistics.clean(spark, base).collect()
    assert set(got) == {t for t, _, _ in statistics.CHI2_PAIRS}
    for test, a, b in statistics.CHI2_PAIRS:
        want = brute_chi2([(row[a], row[b]) for row in clean])
        row = got[test]
        assert row["df"] == want["df"] and row["n"] == want["n"] and row["cells_lt5"] == want["cells_lt5"], test
        for k in ("chi2", "v", "min_exp"):
            assert close(row[k], want[k]), (test, k, row[k], want[k])
        assert close(row["p"], want["p"], rel=1e-7, abs_=1e-12), (test, row["p"], want["p"])
        if want["v"] is not None:
            band = ("strong" if want["v"] > .3 else "moderate-strong" if want["v"] > .2
                    else "moderate" if want["v"] > .1 else "weak")
            assert row["strength"] == band and row["sig"] == (want["p"] < 0.05)
