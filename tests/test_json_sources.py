"""JSON sources: the JSON Lines export reads back exactly; array files keep element positions."""

from __future__ import annotations

import json
import os
import tempfile
from leadlens.sources.export import export_log_json
from tests import golden


def test_json_export_is_ordered_by_seq(spark):
    log = golden.log(spark)
    out = os.path.join(tempfile.mkdtemp(prefix="leadlens-json-"), "export")
    export_log_json(log.repartition(4), out)
    seqs = []
    for name in sorted(f for f in os.listdir(out) if f.endswith(".json")):
        with open(os.path.join(out, name)) as fh:
            seqs += [json.loads(line)["seq"] for line in fh]
    assert seqs == sorted(seqs) == list(range(1, 14))


# Made-up bodies: valid ones, cut-off ones, JSON that is not strict, and text after the end.
BODIES = {
    '[{"a": 1}, {"b": "x]"}]': 2, " [] \n": 0, "[1, [2, 3], null]": 3, '[{"a": 1}, {"b"': None, "[{'a': 1}]": None, '{"a": [1]}': None,
    "[1] [2]": None, "[1] trailing": None, "[1] trailing ]": None, "[1]] x": None, "[1]} x": None, '[1], "b": [2]': None, "[1], [2]": None, "[1],": None,
}
