"""The interval around the stockpiling gap on customers whose behaviour is known."""

import math

from builders import T, build, catalog, header, line
from promolens.plans.analysis import PromoAnalysis


def interval(spark, buyers, control):
    """Each entry is a customer's orders in the week before and in the week after the event."""
    headers, lines = [], []
    new = lambda user, offset: headers.append(header(len(headers) + 1, user, offset))
    for user, (before, after) in enumerate([*buyers, *control]):
        for offset, times in ((-3, before), (4, after)):
            for _ in range(times):
                new(user, offset)
        if user < len(buyers):
            new(user, 0)
            lines.append(line(len(headers), 1, 0, 10, "Drinks", 10, 1))
    run = PromoAnalysis(spark, build(spark, catalog(f"P,1,C,,,,{T},Ejecutado"), lines, headers + headers[:9]))
    row = run.stockpiling_interval().collect()[0]
    run.close()
    return row


def error(group):
    b, a = (sum(x) for x in zip(*group))
    return 100 / b * math.sqrt(sum((y - a / b * x) ** 2 for x, y in group))


def test_known_effects(spark):
    halved = [(4, 2), (4, 1), (4, 3), (0, 0)] * 15
    steady = [(4, 4), (4, 4), (4, 5), (4, 3)] * 15
    row = interval(spark, halved, steady)
    se = math.hypot(error(halved), error(steady))
    assert row["buyers"] == 60 and math.isclose(row["gap"], -50) and math.isclose(row["gap_se"], se)
    assert math.isclose(row["low"], -50 - 1.96 * se) and math.isclose(row["high"], -50 + 1.96 * se)
    assert row["verdict"] == "stockpiling"
    assert interval(spark, steady, steady)["verdict"] == "no_stockpiling"


def test_groups_that_say_nothing(spark):
    few = interval(spark, [(4, 2)] * 29, [(2, 2)] * 40)
    assert (few["gap"], few["gap_se"], few["verdict"]) == (-50, 0, "unclear")
    silent = interval(spark, [(0, 1)] * 40, [(2, 2)] * 40)
    assert (silent["buyers"], silent["gap_se"], silent["low"], silent["verdict"]) == (40, None, None, "unclear")
