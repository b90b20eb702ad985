import random
import re

from rivulet.llm import conversations as C

SOUND = re.compile("(s?(ua)+)?")


def brute_force(initials, faults):
    """Try every series of edits, dearer ones only after all cheaper ones have failed."""
    def tries(turn, left, letters, roles):
        if turn == len(initials) and SOUND.fullmatch(roles):
            found.append(letters)
        if left >= 2:
            for role in "ua":
                tries(turn, left - 2, letters + "I", roles + role)
        if turn < len(initials):
            if left >= 3:
                tries(turn + 1, left - 3, letters + "D", roles)
            if faults[turn] in (C.SOUND, C.TRUNCATED):
                extra = faults[turn] == C.TRUNCATED
                if left >= extra:
                    tries(turn + 1, left - extra, letters + "K", roles + initials[turn])
                if left >= 2 + extra:
                    for role in "ua":
                        tries(turn + 1, left - 2 - extra, letters + "R", roles + role)

    cost = 0
    while True:
        found = []
        tries(0, cost, "", "")
        if found:
            return cost, min(found)
        cost += 1


def test_random_conversations_match_every_series_of_edits():
    draw = random.Random(5)
    for _ in range(400):
        initials = [draw.choice("uuuaaas ") for _ in range(draw.randrange(5))]
        faults = [draw.choice([C.SOUND] * 4 + [C.BLANK, C.DUPLICATE, C.TRUNCATED]) for _ in initials]
        assert C.cheapest_edits(initials, faults) == brute_force(initials, faults)


def test_search_stays_short_in_long_conversations():
    draw = random.Random(6)
    initials = [draw.choice("uas") for _ in range(20_000)]
    faults = [draw.choice([C.SOUND, C.SOUND, C.BLANK, C.TRUNCATED]) for _ in initials]
    cost, letters = C.cheapest_edits(initials, faults)
    assert cost == C.least_costs(initials, faults)[0][C.START]
    assert len(letters) - letters.count("I") == len(initials)


def test_repairs_turns(spark):
    # All turns are made up for the test.
    turns = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "user", "Hello?"), (1, 2, "user", "Hello?"), (1, 5, "assistant", "Hi there"),
             (2, None, None, None), (2, 3, "user", " \t"), (3, 1, "assistant", "Yes."), (3, 0, "user", "No!"),
             (None, 0, "user", "A."), (4, 0, "tool", "B."), (5, 0, "user", "word " * 200_000 + ".")]
    frame = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn int, role string, text string, audit string")
    got = {r.conv_id: (*r[1:8], [tuple(t) for t in r.repaired]) for r in C.repair_conversations(frame).collect()}
    assert got == {
        1: (2, 0, 2, 1, 2, 7, "KKDDK", [("system", "Be brief."), ("user", "Hello?"), ("assistant", "Hi there")]),
        2: (0, 2, 0, 0, 1, 6, "DD", []),
        3: (0, 0, 0, 0, 0, 0, "KK", [("user", "No!"), ("assistant", "Yes.")]),
        None: (0, 0, 0, 0, 0, 2, "KI", [("user", "A."), ("assistant", "")]),
        4: (0, 0, 0, 0, 0, 3, "D", []),
        5: (0, 0, 0, 0, 0, 2, "KI", [("user", turns[-1][3]), ("assistant", "")])}
    assert C.repair_conversations(frame.limit(0)).count() == 0
