import itertools
from decimal import Decimal

from sample import incident_row, sample_incidents

from ambulytics.plans.corrections import apply_delivery, current_incidents, read_delivery

# Made up for the test: an incident sent, corrected, and then sent in its first version again.
FIRST = incident_row(1, 5, 9, "H001", "Fall", 3, 5, 50, 100, "911")
CORRECTED = (*incident_row(1, 5, 9, "H001", "Fall", 3, 5, 30, 80, "911")[:8], None, *incident_row(1, 5, 9, "H001", "Fall", 3, 5, 30, 80, "911")[9:])
BROKEN = (*FIRST[:6], "late", *FIRST[7:])
OTHER = incident_row(2, 6, 9, None, " fall ", 3, 5, 41, 7, "911")
SENT = [FIRST, OTHER, CORRECTED, FIRST, BROKEN, OTHER]


def test_current_rows_do_not_depend_on_deliveries(spark, scratch):
    schema = sample_incidents(spark).schema
    results = []
    for k, cuts in enumerate([(), (2,), (1, 3, 5)]):
        store = f"{scratch}/store{k}"
        for number, (start, end) in enumerate(itertools.pairwise([0, *cuts, len(SENT)])):
            source = f"{scratch}/in{k}-{number}"
            spark.createDataFrame(SENT[start:end], schema).coalesce(1).write.parquet(source)
            for repeat in range(2):  # a delivery that is applied again adds nothing
                apply_delivery(spark, read_delivery(spark, source, number), store, stored=bool(number or repeat))
        results.append(sorted(map(tuple, current_incidents(spark.read.parquet(store)).collect())))
    assert results[0] == results[1] == results[2]
    one, two = results[0]
    assert one[6] is None and one[8:] == (30, Decimal("80.00"), False, 2, Decimal("100.00"))
    assert two[2:4] == (None, " fall ") and two[8:] == (41, Decimal("7.00"), True, 1, Decimal("7.00"))
