"""Rows fit for the marts against a plain search for the largest set that agrees."""

from __future__ import annotations

from collections import Counter

import pytest

from retail_engine import jobs
from retail_engine.operators import quality
from retail_engine.operators.quarantine import ROW_IDS
from retail_engine.plans.build import ShopModel
from retail_engine.plans.together import TablesTogether


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_fit_rows_agree_and_all_others_have_their_faults(spark, request, tmp_path, scale):
    root = request.getfixturevalue(scale)
    found = Counter((r.table_name, r.row_id, tuple(r.faults)) for r in jobs.quarantine_invalid_rows(spark, root, str(tmp_path)).collect())
    tables = {name: [r.asDict() for r in df.collect()] for name, df in jobs._clean_tables(ShopModel(spark, root)).items()}
    own = {
        name: [
            {f"{c}:null" for c in quality.REQUIRED_COLUMNS[name] if row[c] is None}
            | {f"{c}:value" for (t, c), values in quality.ACCEPTED_VALUES.items() if t == name and row[c] is not None and row[c] not in values}
            for row in rows
        ]
        for name, rows in tables.items()
    }
    before = None
    while before != own:  # parents that turn out unfit take their children along, until nothing changes
        before = {name: [set(f) for f in faults] for name, faults in own.items()}
        for child, column, parent, key in quality.RELATIONSHIPS:
            fit = {row[key] for row, faults in zip(tables[parent], own[parent]) if not faults}
            for row, faults in zip(tables[child], own[child]):
                if row[column] is not None and row[column] not in fit:
                    faults.add(f"{column}:parent")
    wanted = Counter(
        (name, None if row[ROW_IDS[name]] is None else str(row[ROW_IDS[name]]), tuple(sorted(faults)))
        for name in tables for row, faults in zip(tables[name], own[name]) if faults
    )
    assert found == wanted and {kind.split(":")[1] for _, _, faults in found for kind in faults} == {"null", "value", "parent"}
    stored = TablesTogether(spark, str(tmp_path))
    fit = {name: stored.read(name).where("state = 'fit'") for name in tables}
    assert sum(df.count() for df in fit.values()) + found.total() == sum(map(len, tables.values()))
    assert quality.check_relationship(fit).isEmpty() and quality.check_accepted_values(fit).isEmpty()
