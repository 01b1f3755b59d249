"""Conversation repair against trying out every way to edit. All turns are made up."""

import hashlib
import random
import re
import subprocess
import sys
from itertools import product

import pyarrow as pa
import pytest
from pyspark import cloudpickle

from arenalytics.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, cost int"
SOUND = re.compile(r"(s?(ua)+)?")


def faults(rows):
    found, seen = [], set()
    for role, text in rows:
        said = text.strip(" \t\n\v\f\r")
        found.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def plain_repair(rows):
    """Cheapest edits by trying all of them, with up to two turns inserted at each place."""
    found, best = faults(rows), (10**9, "", "")
    inserts = ["", "u", "a", "ua", "au"]
    choices = [["D"] if f in ("blank", "duplicate") else ["D", "K", "Ru", "Ra"] for f in found]
    for edits in product(*choices):
        base = sum(4 if e == "D" else 3 * (e[0] == "R") + 3 * (f == "truncated") for e, f in zip(edits, found))
        if base > best[0]:
            continue
        for added in product(inserts, repeat=len(rows) + 1):
            cost = base + 3 * sum(map(len, added))
            if cost > best[0]:
                continue
            audit, turns = "I" * len(added[0]), [(i, "") for i in added[0]]
            for edit, (role, text), more in zip(edits, rows, added[1:]):
                audit += edit[0] + "I" * len(more)
                turns += [] if edit == "D" else [(role if edit == "K" else edit[1], text)]
                turns += [(i, "") for i in more]
            if SOUND.fullmatch("".join(r[:1] or "?" for r, _ in turns)):
                names = {"u": "user", "a": "assistant"}
                best = min(best, (cost, audit, "\n".join(f"{names.get(r, r)}:{t}" for r, t in turns)))
    return best


@pytest.fixture(scope="module")
def talks():
    rng = random.Random(4)
    roles = ["user", "assistant", "system", "tool", "", "user", "assistant"]
    texts = ["Yes.", "No!", " \t", "And then", "Why? ", "x.\n"]
    talks = [[(rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"{i}.") for i in range(rng.randint(1, 4))] for _ in range(120)]
    return [*talks, [("user", "a."), ("assistant", "b.")], [("system", "s.")], [("assistant", "a.")], [("user", "a.")]]


def test_equal_to_trying_every_edit(spark, talks):
    rows = [(i, t, *turn, 0) for i, talk in enumerate(talks) for t, turn in enumerate(talk)]
    report = repair.repair_report(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert len(report) == len(talks)
    for r in report:
        talk = talks[r.conv_id]
        cost, audit, text = plain_repair(talk)
        found = faults(talk)
        assert (r.cost, r.audit) == (cost, audit), talk
        assert r.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(found.count, ("blank", "duplicate", "truncated")))
        initials = [role[:1] for role, _ in talk]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])) and r.gaps == 0


def whole_table_cost(initials):
    """Least cost for a long row of sound turns, by all positions and grammar places."""
    after = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
    costs = {"": 0}

    def insert(costs):
        for _ in range(3):
            for place, cost in list(costs.items()):
                for role in "ua":
                    if to := after[place].get(role):
                        costs[to] = min(costs.get(to, 10**9), cost + 3)
        return costs

    for initial in initials:
        new = {}
        for place, cost in insert(costs).items():
            for to, more in [(place, 4), (after[place].get(initial), 0), *((after[place].get(r), 3) for r in "ua")]:
                if to is not None:
                    new[to] = min(new.get(to, 10**9), cost + more)
        costs = new
    return min(c for p, c in insert(costs).items() if p in ("", "a"))


def test_long_conversation_is_read_in_a_stream():
    rng = random.Random(9)
    talk, initials, most = repair.Conversation(1), "", 0
    sound = []
    for i in range(30_000):
        role = rng.choice(["user", "assistant", "system"]) if rng.random() < 0.3 else ["user", "assistant"][i % 2]
        sound += talk.add(i, role, f"{i}.")
        initials += role[0]
        most = max(most, len(talk.waiting))
    sound += talk.end()
    assert talk.cost == whole_table_cost(initials) and most < 200
    assert SOUND.fullmatch("".join(role[0] for _, role, _, _ in sound))
    edits = "".join(talk.edits)
    assert len(edits.replace("I", "")) == 30_000 and len(sound) == len(edits) - edits.count("D")


def test_repaired_turns_gaps_and_odd_rows(spark):
    rows = [
        (1, 3, "user", "Hello.", 0), (1, 7, "assistant", "Hi.", 0), (1, 7, "assistant", "Hi.", 0), (1, None, "system", "Be kind.", 0),
        (None, 0, None, None, 0), (2, None, "user", "Alone.", 0),
    ]
    turns = spark.createDataFrame(rows, SCHEMA)
    sound = sorted(repair.repaired_turns(turns).where("conv_id is not null").collect())
    assert [tuple(r) for r in sound] == [
        (1, 0, None, "system", "Be kind.", "K"), (1, 1, 3, "user", "Hello.", "K"), (1, 2, 7, "assistant", "Hi.", "K"),
        (2, 0, None, "user", "Alone.", "K"), (2, 1, None, "assistant", "", "I"),
    ]
    asked = spark.createDataFrame([(1,), (2,), (3,), (3,)], "conv_id long")
    report = {r.conv_id: r for r in repair.repair_report(turns, asked).collect()}
    assert set(report) == {None, 1, 2, 3}
    assert (report[1].gaps, report[1].duplicate, report[1].audit) == (3, 1, "KKKD")
    assert (report[None].blank, report[None].audit, report[2].gaps) == (1, "D", 0)
    assert (report[3].cost, report[3].audit, report[3].repaired_sha256) == (0, "", hashlib.sha256(b"").hexdigest())
    assert repair.repair_report(turns.limit(0)).count() == 0


def test_worker_code_runs_without_the_package(tmp_path):
    """Executors may not have the package installed: the code they run has to arrive whole."""
    batch = pa.RecordBatch.from_pylist(
        [{"conv_id": 1, "is_turn": True, "turn": 0, "role": "user", "text": "Hello."}]  # a turn made up for the test
    )
    sent = tmp_path / "sent"
    sent.write_bytes(cloudpickle.dumps((repair._report_batches, batch)))
    program = (
        "import sys; from pyspark import cloudpickle\n"
        "read, batch = cloudpickle.loads(open(sys.argv[1], 'rb').read())\n"
        "print(next(read(iter([batch]))).to_pylist()[0]['audit'])"
    )
    done = subprocess.run([sys.executable, "-I", "-c", program, str(sent)], capture_output=True, text=True, cwd=tmp_path)
    assert done.stdout.strip() == "KI", done.stderr
