"""Each query against the SQL that states its result, on two samples.

The SQL sits beside each query as ``<NAME>_SQL`` and is run by DuckDB over the
same extracts. The odd sample holds NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import importlib
import os

import pytest

from conftest import same_rows

MODULES = ["weekly", "history", "sequences", "profiles", "changes", "jobs", "network"]


def _pairs():
    found = []
    for name in MODULES:
        mod = importlib.import_module(f"legaudit.plans.{name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and isinstance(getattr(mod, attr), str):
                query = attr[:-4].lower()
                if callable(getattr(mod, query, None)):
                    found.append((name, query))
    found.append(("streaming", "stream_change_counts_daily"))
    return found


def _load(module: str, query: str):
    if module == "streaming":
        mod = importlib.import_module("legaudit.streaming.changes")
    else:
        mod = importlib.import_module(f"legaudit.plans.{module}")
    return getattr(mod, query), getattr(mod, query.upper() + "_SQL")


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,query", _pairs())
def test_query_matches_reference_sql(spark, data_root, tmp_path, sample, module, query):
    location = os.path.join(data_root, sample)
    func, sql = _load(module, query)
    kwargs = {}
    if "output" in func.__code__.co_varnames:
        kwargs["output"] = str(tmp_path / "out")
    same_rows(func(spark, location, **kwargs), location, sql)


@pytest.mark.parametrize("query", ["annotated_legs", "weekly_gap_summary", "weekly_gap_detail",
                                   "weekly_gaps_by_branch"])
def test_flagship_queries_match_on_the_larger_sample(spark, sf01, query):
    module = "history" if query == "weekly_gaps_by_branch" else "weekly"
    func, sql = _load(module, query)
    same_rows(func(spark, sf01), sf01, sql)
