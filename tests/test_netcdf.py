import datetime as dt
import struct

import numpy as np
import pytest

from quadrant.plans import grids as plans
from quadrant.sources import netcdf, versioned

KINDS = {"i2": 3, "f4": 5, "f8": 6}


def gridded_file(variables: dict, sizes: dict, records: int) -> bytes:
    """A small file in the classic layout, made up for the test.  ``variables``
    maps names to (dimensions, values, attributes); ``t`` is the record dimension."""
    pad = lambda b: b + b"\0" * (-len(b) % 4)
    name = lambda s: struct.pack(">i", len(s)) + pad(s.encode())
    dims = ["t", *sizes]

    def attributes(atts):
        out = struct.pack(">ii", 12 if atts else 0, len(atts))
        for k, v in atts.items():
            kind, n, data = (2, len(v), v.encode()) if isinstance(v, str) else (KINDS[v.dtype.str[1:]], 1, v.byteswap().tobytes())
            out += name(k) + struct.pack(">ii", kind, n) + pad(data)
        return out

    big = {k: np.asarray(v).astype(np.asarray(v).dtype.newbyteorder(">")) for k, (_, v, _) in variables.items()}
    slab = {k: -(-big[k].itemsize * int(np.prod(big[k].shape[d[0] == "t":])) // 4) * 4 for k, (d, _, _) in variables.items()}

    def header(begin):
        out = b"CDF\x01" + struct.pack(">iii", records, 10, len(dims))
        out += b"".join(name(d) + struct.pack(">i", sizes.get(d, 0)) for d in dims)
        out += attributes({"title": "made up"}) + struct.pack(">ii", 11, len(variables))
        for k, (d, v, atts) in variables.items():
            out += name(k) + struct.pack(f">{len(d) + 1}i", len(d), *map(dims.index, d)) + attributes(atts)
            out += struct.pack(">iii", KINDS[np.asarray(v).dtype.str[1:]], slab[k], begin[k])
        return out

    at, begin = len(header(dict.fromkeys(variables, 0))), {}
    ordered = sorted(variables, key=lambda k: variables[k][0][0] == "t")
    for k in ordered:
        begin[k], at = at, at + slab[k]
    body = b"".join(pad(big[k].tobytes()) for k in ordered if variables[k][0][0] != "t")
    for i in range(records):
        body += b"".join(pad(big[k][i:i + 1].tobytes()) for k in ordered if variables[k][0][0] == "t")
    return header(begin) + body


def packed_year(steps: int = 7) -> tuple[bytes, np.ndarray]:
    """Three cells a day in tenths: a fill value, a missing one and a reading, which
    is negative on the second day."""
    stored = np.array([[-32768, -32767, 10 * i + 5] for i in range(steps)], np.int16).reshape(steps, 3)
    stored[1:2, 2] = -10
    markers = {"_FillValue": np.array([-32768], np.int16), "missing_value": np.array([-32767], np.int16),
               "scale_factor": np.array([0.1]), "units": "mm"}
    return gridded_file({"LONGITUDE": (["x"], np.array([70.0, 71.0, 72.0]), {}), "LATITUDE": (["y"], np.array([9.5]), {}),
                         "TIME": (["t"], 44561.5 + np.arange(steps), {}), "RAINFALL": (["t", "y", "x"], stored.reshape(steps, 1, 3), markers)},
                        {"y": 1, "x": 3}, steps), stored


@pytest.mark.parametrize("part_bytes", [1 << 20, 60])
def test_packed_slices_with_both_markers(spark, tmp_path, part_bytes):
    data, stored = packed_year()
    (tmp_path / "a.nc").write_bytes(data)
    rows = {m: sorted(netcdf.read_grid(spark, str(tmp_path), masked=m, partBytes=part_bytes).collect(), key=lambda r: r.step) for m in (False, True)}
    assert [r.step for r in rows[True]] == list(range(1, 8)) and rows[True][0].longitude == [70, 71, 72]
    for i in range(7):
        plain, masked = rows[False][i].rainfall, rows[True][i].rainfall
        assert plain[0] == rows[False][i].fill_value == pytest.approx(-3276.8) and np.isnan(masked[0])
        assert np.isnan(plain[1]) and np.isnan(masked[1])
        assert plain[2] == masked[2] == pytest.approx(stored[i, 2] / 10)


def test_an_archive_reports_every_file(spark, tmp_path):
    folder, out = tmp_path / "in", str(tmp_path / "out")
    (folder / "2022").mkdir(parents=True)
    data, _ = packed_year()
    # Besides a whole file: one without steps, one cut short, and one of another kind.
    (folder / "a.nc").write_bytes(data)
    (folder / "2022" / "a.nc").write_bytes(packed_year(0)[0])
    (folder / "cut.nc").write_bytes(data[:-5])
    (folder / "notes.txt").write_text("made up for the test")
    got = plans.ingest_archive(spark, str(folder), out)
    files = {r.source_file: tuple(r)[1:] for r in got["files"].collect()}
    assert files["a.nc"] == (7, dt.date(2023, 1, 1), dt.date(2023, 1, 7), 6, 14, 1, pytest.approx(sum(i + 0.5 for i in range(7) if i != 1)))
    assert files["2022/a.nc"][0] == 0 and len(files) == 2
    errors = {r.source_file: r.error for r in got["unreadable"].collect()}
    assert set(errors) == {"cut.nc", "notes.txt"} and "ends within RAINFALL" in errors["cut.nc"]
    readings = sorted((r.date.day, r.longitude, r.latitude, round(r.rainfall, 6), r.source_file) for r in got["readings"].collect())
    assert readings == [(i + 1, 72.0, 9.5, i + 0.5, "a.nc") for i in range(7) if i != 1]
    units = got["attributes"].where("source_file = 'a.nc' AND variable = 'RAINFALL'").collect()
    assert {(r.attribute, r.type, r.text, r.numbers and r.numbers[0]) for r in units} == {
        ("_FillValue", "short", None, -32768), ("missing_value", "short", None, -32767), ("scale_factor", "double", None, 0.1), ("units", "char", "mm", None)}
    assert set(versioned.read_latest(spark, out)) == {"counts", "files", "unreadable", "attributes", "readings"}
