"""Connected components against a plain union of linked nodes."""

import random

import pytest

from ferrule.operators import components


@pytest.mark.parametrize("links_per_task", [500_000, 40])
def test_components_match_a_plain_union(spark, monkeypatch, links_per_task):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    rng = random.Random(links_per_task)
    links = [(rng.randrange(-300, 300), rng.randrange(-300, 300)) for _ in range(180)]
    links += [(i, i + 1) for i in range(1000, 1060)] + [(2000, i) for i in range(2001, 2050)] + [(7, 7), (None, 3), links[0]]
    group = {}
    for a, b in links:
        if a is not None and a != b:
            whole = group.get(a, {a}) | group.get(b, {b})
            group.update(dict.fromkeys(whole, whole))
    got = components.connected(spark.createDataFrame(links, "a long, b long").repartition(6)).collect()
    assert len(got) == len(group) and {r.node: r.component for r in got} == {x: min(own) for x, own in group.items()}
