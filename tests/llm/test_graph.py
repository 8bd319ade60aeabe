"""Connected components of made-up links."""

import numpy as np

from tideline.llm import graph

LINKS = "a long, b long"


def groups(links):
    label = {v: v for link in links for v in link}
    for a, b in links:
        low, high = sorted((label[a], label[b]))
        label = {v: low if x == high else x for v, x in label.items()}
    return label


def test_components(spark, monkeypatch):
    random = np.random.default_rng(3)
    chain = [(i, i + 1) for i in range(60)]
    crowd = [(int(a) + 100, int(b) + 100) for a, b in random.integers(0, 40, (400, 2))]
    pairs = [(int(a) + 200, int(b) + 200) for a, b in random.integers(0, 100, (60, 2))]
    links = [*chain, *crowd, *pairs, (500, 500)]
    carried, saved = [], graph.saved

    def counted(df, name):
        out = saved(df, name)
        if name == "links":
            carried.append(out.count())
        return out

    monkeypatch.setattr(graph, "saved", counted)
    found = graph.components(spark.createDataFrame(links, LINKS))
    assert sorted(map(tuple, found.collect())) == sorted(groups(links).items())
    # What a group has settled within itself isn't read in each turn again.
    assert carried[-1] == 0 and carried[1] < carried[0] / 2 and sum(carried) < 2 * len(links)

    more = [(60, 139), (205, 600), (601, 602), (500, 500)]
    found = graph.components(spark.createDataFrame(more, LINKS), found)
    assert sorted(map(tuple, found.collect())) == sorted(groups(links + more).items())
    assert graph.components(spark.createDataFrame([], LINKS)).count() == 0
