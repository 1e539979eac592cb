"""Daily revenue while orders and payments land in any order.  All orders and payments are made up for the tests."""

from __future__ import annotations

import random

import pytest

from retail_engine.operators import cleaning, orders, reports
from retail_engine.streaming.revenue import stream_daily_revenue
from tests.rows import raw


def _landings(rng):
    """Rows of both tables: orders land again with other dates, and payments succeed or are refunded late."""
    placed = [
        {"id": rng.randrange(25), "customer_id": rng.choice([None, 1, 2, 3]), "order_date": rng.choice(["2024-01-31", "2024-02-01", "2024-02-09", None]),
         "status": rng.choice(["delivered", "delivered", "delivered", "returned"]), "total_cents": rng.choice([None, 1000, 2550])}
        for _ in range(60)
    ]
    paid = [{"id": i, "order_id": rng.randrange(30), "status": rng.choice(["success", "success", "success", "failed", "refunded"]), "amount_cents": 1000} for i in range(50)]
    return placed, paid


@pytest.mark.parametrize("seed", [1, 2])
def test_figures_are_right_after_every_batch(spark, tmp_path, seed):
    rng = random.Random(seed)
    placed, paid = _landings(rng)
    seen = {"shop_orders": [], "shop_payments": []}
    for table, rows in (("shop_orders", placed[:1]), ("shop_payments", paid[:1])):
        seen[table] += rows
        raw(spark, table, rows).coalesce(1).write.parquet(f"{tmp_path}/{table}/first")
    folders = [f"{tmp_path}/{table}/*" for table in seen]
    for step in range(4):
        table = stream_daily_revenue(spark, *folders, f"{tmp_path}/state", f"{tmp_path}/progress", max_files=1)
        kept = orders.kept_orders(*(clean(raw(spark, name, rows)) for clean, (name, rows) in zip((cleaning.clean_orders, cleaning.clean_payments), seen.items())))
        assert sorted(map(tuple, table.read().collect())) == sorted(map(tuple, reports.daily_revenue_kpis(kept).collect()))
        for name, rows in (("shop_orders", placed[1 + step * 20 :][:20]), ("shop_payments", paid[1 + step * 16 :][:16])):
            if rows:
                seen[name] += rows
                raw(spark, name, rows).coalesce(1).write.parquet(f"{tmp_path}/{name}/step{step}")


def test_a_batch_that_comes_again_changes_nothing(spark, tmp_path):
    raw(spark, "shop_orders", [{"id": 1, "order_date": "2024-01-01", "status": "delivered", "total_cents": 500}]).write.parquet(f"{tmp_path}/orders")
    raw(spark, "shop_payments", [{"id": 1, "order_id": 1, "status": "success", "amount_cents": 500}]).write.parquet(f"{tmp_path}/payments")
    for progress in ("one", "lost"):  # the second start has lost its checkpoint and reads all files again as its first batch
        table = stream_daily_revenue(spark, f"{tmp_path}/orders", f"{tmp_path}/payments", f"{tmp_path}/state", f"{tmp_path}/{progress}")
        assert [(r.total_orders, str(r.net_revenue)) for r in table.read().collect()] == [(1, "5.00")]
