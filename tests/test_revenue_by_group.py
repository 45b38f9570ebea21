"""Revenue tables per game: each game must read as if its payments were the only ones."""

import pytest
from helpers import data_dir

from metricweave.plans import revenue
from metricweave.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_each_game_equals_its_own_payments(spark, folder):
    payments = read_table(spark, data_dir(folder), "game_payments")
    bridge = revenue.game_mrr_bridge(payments).collect()
    months = {r.month for r in bridge}
    games = {r.game_name for r in bridge}
    assert len(bridge) == len(months) * len(games)
    for game in list(games)[:3]:
        own = payments.where(payments.game_name.eqNullSafe(game))
        alone = {r.month: r for r in revenue.mrr_bridge(own).collect()}
        churn = {r.month: r for r in revenue.monthly_churn(own).collect()}
        for row in (r for r in bridge if r.game_name == game):
            assert row.mrr - row.prev_mrr == (row.new_mrr + row.reactivated_mrr + row.expansion_mrr
                                              - row.contraction_mrr - row.churned_mrr)
            if row.month in alone:
                assert all(row[c] == alone[row.month][c] for c in revenue.BRIDGE_COLUMNS)
                assert row.churn_rate == churn[row.month].churn_rate
                assert row.revenue_churn_rate == churn[row.month].revenue_churn_rate
            else:
                assert row.mrr == 0


def test_no_payments_give_no_months(spark):
    none = read_table(spark, data_dir("odd"), "game_payments").limit(0)
    assert revenue.game_mrr_bridge(none).count() == 0
    assert revenue.monthly_churn(none).count() == 0
    assert revenue.cohort_retention(none).count() == 0
