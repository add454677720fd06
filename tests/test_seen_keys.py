"""The index of seen keys gives the same answers before and after its parts are joined."""

from kiln.sinks import seen_keys
from kiln.sinks.store import Catalog


def test_keys_are_found_in_every_part(spark, scratch, monkeypatch):
    monkeypatch.setattr(seen_keys, "MAX_PARTS", 1)
    catalog = Catalog(spark, scratch)

    def frame(values, name=seen_keys.KEY):
        return spark.createDataFrame([(v,) for v in values], f"{name} bigint")

    seen_keys.write(catalog, "t", "v0", frame([1, 5]))
    catalog.commit("v0", [(seen_keys.LAYER, "t", "v0")])
    known, layers = {1, 5}, []
    for version, asked in (("v1", [None, 5, 7]), ("v2", [None, 7, 9]), ("v3", [None])):
        new = [r.id for r in seen_keys.unseen(catalog, "t", frame(asked, "id"), "id").collect()]
        assert len(new) == len(set(new)) and set(new) == set(asked) - known
        entry = seen_keys.add(catalog, "t", version, frame(new))
        catalog.commit(version, [entry])
        layers.append(entry[0])
        known |= set(new)
    assert layers == ["keys_delta", "keys", "keys_delta"]
    assert sorted(r[0] or 0 for r in seen_keys.read(catalog, "t").collect()) == [0, 1, 5, 7, 9]
