"""Split cleaned tables into rows that are fit for the marts and rows that are not, so that what is kept agrees."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_engine.functions.frames import left_join_keyed, union_all
from retail_engine.operators.quality import ACCEPTED_VALUES, RELATIONSHIPS, REQUIRED_COLUMNS
from retail_engine.plans.together import TablesTogether

# Every table after those that its rows refer to, with the column that names a row.
ROW_IDS = {
    "customers": "customer_id", "products": "product_id", "orders": "order_id", "order_items": "order_item_id",
    "payments": "payment_id", "reviews": "review_id", "sessions": "session_id", "marketing_events": "event_id",
}


def find_faults(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each table with ``faults``, an array of ``column:kind``, empty for rows that are fit.

    Kinds are ``null`` for a missing required value, ``value`` for one outside its accepted list, and ``parent`` for a
    reference to which no fit row answers.  Tables are judged after their parents, so a fault carries on to all
    rows that depend on it.
    """
    judged: dict[str, DataFrame] = {}
    for name in ROW_IDS:
        rows = tables[name]
        faults = [F.when(F.col(c).isNull(), F.lit(f"{c}:null")) for c in REQUIRED_COLUMNS[name]]
        faults += [F.when(~F.col(c).isin(values), F.lit(f"{c}:value")) for (table, c), values in ACCEPTED_VALUES.items() if table == name]
        for child, column, parent, key in RELATIONSHIPS:
            if child == name:
                fit = judged[parent].where(F.size("faults") == 0).select(F.col(key).alias(column)).distinct()
                found = f"_has_{column}"
                rows = left_join_keyed(rows, fit.withColumn(found, F.lit(True)), column)
                faults.append(F.when(F.col(column).isNotNull() & F.col(found).isNull(), F.lit(f"{column}:parent")))
        judged[name] = rows.select(*tables[name].columns, F.array_sort(F.array_compact(F.array(*faults))).alias("faults"))
    return judged


def quarantine_invalid_rows(tables: dict[str, DataFrame], stored: TablesTogether) -> DataFrame:
    """Store the fit rows of each table, and apart from them the others with their faults; returns the latter's ids and faults.

    In ``stored`` each table has a folder for rows whose ``state`` is fit and one for those in quarantine.  All tables are
    replaced together.
    """
    judged = find_faults(tables)
    split = {name: rows.withColumn("state", F.when(F.size("faults") == 0, "fit").otherwise("quarantine")) for name, rows in judged.items()}
    after = stored.commit(replace=split, partition_by={name: ["state"] for name in split})
    return union_all(
        after.read(name).where("state = 'quarantine'").select(F.lit(name).alias("table_name"), F.col(key).cast("string").alias("row_id"), "faults")
        for name, key in ROW_IDS.items()
    )
