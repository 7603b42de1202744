"""Past states of the menu against a plain replay of its changes."""

import pytest

from tests.oracle import data_dir
from tillcube.operators.changes import distinct_changes
from tillcube.operators.menu_history import menu_history
from tillcube.rules import TRIM_CHARS
from tillcube.sources.tables import Tables


def replayed(menu, changes, sold):
    """Periods of each item, one change after another."""
    states = {m["item_id"]: [(None, (m["name"], m["category_id"], m["price"], m["is_available"]))] for m in menu}
    ended, out = {}, []
    for c in sorted(changes, key=lambda c: (c["ts"], c["seq"], c["change_id"])):
        item, name = c["target_id"], None if c["name"] is None else c["name"].strip(TRIM_CHARS)
        if c["op"] == "add":
            out.append((None, c["change_id"], c["ts"], None, name, c["category_id"], c["price"], True))
        elif item in states and item not in ended:
            now = states[item][-1][1]
            if c["op"] == "edit":
                states[item].append((c["ts"], (name, c["category_id"], c["price"], now[3])))
            elif c["op"] == "toggle":
                states[item].append((c["ts"], (*now[:3], not now[3])))
            elif item not in sold:
                ended[item] = c["ts"]
    for item, found in states.items():
        periods = []
        for i, (start, state) in enumerate(found):
            end = found[i + 1][0] if i + 1 < len(found) else ended.get(item)
            if start is not None and start == end:
                continue
            if periods and periods[-1][2] == state:
                periods[-1][1] = end
            else:
                periods.append([start, end, state])
        out += [(item, None, start, end, *state) for start, end, state in periods]
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_history_equals_replay(spark, scale):
    t = Tables(spark, data_dir(scale))
    changes = distinct_changes(t.master_change)
    # Made up for the test: a third of the items were never sold, and many changes happen within the same day and second.
    lines = t.order_item.filter("item_id % 3 <> 0")
    for rows in (changes, changes.selectExpr("* EXCEPT (ts, target_id)", "date_trunc('MONTH', ts)::timestamp_ntz AS ts", "target_id % 40 AS target_id")):
        got = menu_history(t.menu_item, rows, lines).collect()
        menu_changes = [c.asDict() for c in rows.filter("entity = 'menu_item'").collect()]
        want = replayed([m.asDict() for m in t.menu_item.collect()], menu_changes, {r[0] for r in lines.select("item_id").distinct().collect()})
        assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
