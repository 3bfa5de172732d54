import json
import os

from signalyard.plans.saved import dataset_report


def test_columns_types_and_preview(spark, scratch):
    # Made-up lines: fields of several types, a missing field, lines that aren't objects.
    lines = {
        "devType=DT1/signal=S": ['{"devID":"a","timestamp":1,"fw":1.5}', '{"devID":null,"timestamp":2,"new":null}', '{"devID":"b","time', "[1]"],
        "devType=D%2F2/signal=__HIVE_DEFAULT_PARTITION__": ['{"timestamp":"3"}', "", '{"n":5,"timestamp":4}'],
    }
    for folder, content in lines.items():
        os.makedirs(f"{scratch}/d/{folder}")
        with open(f"{scratch}/d/{folder}/part-0.json", "w") as file:
            file.write("\n".join(content) + "\n")
    found = {r.name: r for r in dataset_report(spark, scratch + "/d").collect()}
    types = {name: r.type for name, r in found.items()}
    assert types.pop("fw").startswith("decimal")
    assert types == {"devID": "string", "timestamp": "string", "new": "string", "n": "bigint", "devType": "string", "signal": "string"}
    assert {r.n_rows for r in found.values()} == {6}
    rows = set(zip(*(found[c].preview for c in ("devType", "signal", "devID", "timestamp", "n")), strict=True))
    assert rows == {("DT1", "S", "a", "1", None), ("DT1", "S", None, "2", None), ("DT1", "S", None, None, None),
                    ("D/2", None, None, "3", None), ("D/2", None, None, "4", "5")}
    assert json.loads(json.dumps(found["fw"].preview)).count("1.5") == 1
    assert {r.name for r in dataset_report(spark, scratch + "/none").collect()} == {"devType", "signal"}
    assert dataset_report(spark, scratch + "/d").inputFiles() == []  # no list of files in the driver
