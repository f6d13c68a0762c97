"""Hand-computed cases of the queries about time, likeness and order. All people, cards and phones are invented."""

import datetime as dt
import random
from itertools import combinations

from pyspark.sql import functions as F

from cardflow.operators import partitions
from cardflow.plans import analytics, identities, sequences, timelines

UTC = dt.timezone.utc
CARDS = "4000000000000001", "4000000000000002"


def day(number, hour=0):
    return dt.datetime(2022, 1, 1, hour, tzinfo=UTC) + dt.timedelta(days=number)


def txns(spark, rows):
    """(ssn, date offset, type, amount) as transactions."""
    made = [(f"c{s}", None if d is None else day(d).date(), s, 1, t, a, i) for i, (s, d, t, a) in enumerate(rows)]
    return spark.createDataFrame(made, "card_no string, txn_date date, ssn long, branch_code long, txn_type string, amount int, txn_id long") \
        .selectExpr("card_no", "txn_date", "ssn", "branch_code", "txn_type", "cast(amount as decimal(18,2)) amount", "txn_id")


def test_periods_in_which_two_customers_hold_a_value(spark):
    rows = [(1, None, 10, CARDS[0]), (1, 10, 20, CARDS[0]), (1, 20, None, CARDS[1]),  # 1 holds the first card until day 20
            (2, None, 5, CARDS[1]), (2, 5, 12, CARDS[0]), (2, 12, 15, CARDS[1]), (2, 15, None, CARDS[0]),
            (3, 20, None, CARDS[0]), (3, None, 20, "short"), (4, None, None, CARDS[1]), (4, None, None, CARDS[1])]
    at = lambda d: None if d is None else day(d)
    history = spark.createDataFrame([(s, c, None, at(a), at(b)) for s, a, b, c in rows],
                                    "ssn long, card_no string, phone string, valid_from timestamp, valid_to timestamp")
    found = {(r.value, r.ssn_a, r.ssn_b, r.held_from and r.held_from.astimezone(UTC).replace(tzinfo=None),
              r.held_to and r.held_to.astimezone(UTC).replace(tzinfo=None)) for r in timelines.shared_identity_periods(history).collect()}
    plain = lambda d: None if d is None else day(d).replace(tzinfo=None)
    assert found == {(CARDS[0], 1, 2, plain(5), plain(12)), (CARDS[0], 1, 2, plain(15), plain(20)), (CARDS[0], 2, 3, plain(20), None),
                     (CARDS[1], 1, 4, plain(20), None), (CARDS[1], 2, 4, None, plain(5)), (CARDS[1], 2, 4, plain(12), plain(15))}


def test_bursts_end_after_more_than_the_allowed_quiet_days(spark):
    rows = [(1, 0, "Gas", 5), (1, 0, "Gas", None), (1, 7, "Gas", 2), (1, 15, "Gas", None), (2, 3, "Gas", 1), (3, None, "Gas", 1)]
    found = sorted((r.card_no, r.first_date, r.last_date, r.active_days, r.n, r.total) for r in timelines.card_bursts(txns(spark, rows)).collect())
    date = lambda d: day(d).date()
    assert found == [("c1", date(0), date(7), 2, 3, 7), ("c1", date(15), date(15), 1, 1, None), ("c2", date(3), date(3), 1, 1, 1)]


def test_no_task_gets_more_card_days_than_it_should_hold(spark, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 500)
    rows = spark.range(8000).selectExpr("concat('c', id) card_no", "date'2022-01-01' txn_date", "cast(1 as decimal(18,2)) amount")
    found = timelines.card_bursts(rows.unionByName(rows))
    held = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(held) == 8000 and max(held) <= 500


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_similar_customers_match_comparing_all_pairs(spark):
    dice = random.Random(2)
    texts = []
    for _ in range(25):
        text = list("Ada") + ["|"] + [dice.choice("AMESÉ") for _ in range(4)] + ["|"] + [dice.choice("12 oak") for _ in range(dice.choice((1, 8)))] + ["|"] + list("Bo")
        for _ in range(4):
            texts.append("".join(text))
            at = dice.choice([i for i, c in enumerate(text) if c != "|"])
            text[at:at + 1] = dice.choice(([], ["x"], [text[at], "y"]))
    people = [(i // 2 if i % 9 == 0 else i, *t.split("|")) for i, t in enumerate(texts)]
    frame = spark.createDataFrame([*people, (900, None, "Ames", "1,Oak", "Bo"), (901, "Ada", "Ames", "", "Bo")],
                                  "ssn long, first_name string, last_name string, street_address string, city string")
    expected = {}
    squeezed = [(p[0], "|".join(p[1:]).lower().replace(" ", "")) for p in people if p[3]]
    for (a, x), (b, y) in combinations(squeezed, 2):
        near = edit_distance(x, y)
        if a != b and near <= 2:
            expected[min(a, b), max(a, b)] = min(near, expected.get((min(a, b), max(a, b)), 9))
    found = {(r.ssn_a, r.ssn_b): r.distance for r in identities.similar_customers(frame).collect()}
    assert found == expected and set(expected.values()) == {0, 1, 2}


def test_a_common_name_and_town_bring_no_texts_together(spark):
    streets = random.Random(3)
    texts = ["ada|ames|" + "".join(streets.choices("abcdefghij0123456789", k=18)) + "|springfield" for _ in range(300)]
    frame = spark.createDataFrame([(i, text, len(text)) for i, text in enumerate([*texts, texts[0].replace("ames", "amse")])],
                                  "text_id long, text string, size int")
    met = {tuple(r) for r in identities._texts_to_compare(frame, 2).collect()}
    assert (0, 300) in met and len(met) < 30


def test_cube_counts_each_customer_once_in_every_subtotal(spark):
    rows = [(s, d, t, 1) for s in range(40) for d in (0, 40) for t in ("Gas", "Bills", None)] + [(99, 0, "Gas", 5), (1, None, "Gas", 5)]
    people = spark.createDataFrame([(s, "AB"[s % 2], None) for s in range(40)], "ssn long, state string, last_updated timestamp")
    found = {(r.by_state, r.by_type, r.by_month, r.state, r.txn_type, r.month): (r.n, r.total, r.customers)
             for r in analytics.spending_cube(txns(spark, rows), people).collect()}
    assert found[False, False, False, None, None, None] == (240, 240, 40)
    assert found[True, False, False, "A", None, None] == (120, 120, 20)
    assert found[False, True, False, None, None, None] == (80, 80, 40)
    assert found[True, True, True, "B", "Gas", 2] == (20, 20, 20)
    assert len(found) == 3 * 4 * 3


def test_frequent_orders_match_trying_all(spark):
    dice = random.Random(9)
    rows = [(s, dice.randrange(9), dice.choice(("Gas", "Bills", "Travel")), 1) for s in range(12) for _ in range(dice.randint(1, 9))]
    rows += [(77, None, "Gas", 1), (78, 3, None, 1), rows[0]]

    def follows(ssn, order):
        at = -1
        for kind in order:
            later = [d for s, d, t, _ in rows if s == ssn and t == kind and d is not None and d > at]
            if not later:
                return False
            at = min(later)
        return True

    expected, grown = {}, [()]
    while grown:
        counted = {(*o, t): sum(follows(s, (*o, t)) for s in range(12)) for o in grown for t in ("Gas", "Bills", "Travel")}
        grown = [o for o, n in counted.items() if n >= 3]
        expected |= {o: counted[o] for o in grown}
    found = sequences.frequent_type_orders(txns(spark, rows)).collect()
    assert {tuple(r.types): r.customers for r in found} == expected and max(map(len, expected)) > 2
    assert all(r.share_pct == 100 * r.customers / 12 for r in found)
    assert sequences.frequent_type_orders(txns(spark, rows).where("false")).count() == 0
