"""Gridded files in the NetCDF classic layout as Spark tables.

Three Python data sources:

* ``quadrant_grid`` reads every time step of one 3-D variable (time,
  latitude, longitude) into one row per file and step, with both axes, the
  step's values (longitude varying fastest), the time value and the
  variable's ``_FillValue`` (NULL when absent).  Readings equal to the variable's
  ``missing_value`` are NaN; fill values are left as they are, unless asked for.
* ``quadrant_grid_catalog`` lists every variable of every file with its
  dimensions (outermost first), shape and fill value, reading only the
  header.
* ``quadrant_grid_attributes`` lists every attribute of every variable.

A file that cannot be read fails the job, or is reported as a row with the reason.

The classic (CDF-1) and 64-bit-offset (CDF-2) layouts are read with NumPy,
including record (unlimited) dimensions and ``scale_factor``/``add_offset``
packing.  HDF5-based files are rejected with a clear error.  Tasks open the
files themselves, so the folder must be visible to every executor under the
same path (a shared or mounted file system).
"""

from __future__ import annotations

import os
import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# Type codes of the classic layout and the NumPy types they hold.
NC_TYPES = {1: ">i1", 2: "S1", 3: ">i2", 4: ">i4", 5: ">f4", 6: ">f8"}
NC_DIMENSION, NC_VARIABLE, NC_ATTRIBUTE = 0x0A, 0x0B, 0x0C

SLICE_SCHEMA = ("source_file string, step int, time_days double, longitude array<double>, "
                "latitude array<double>, rainfall array<double>, fill_value double")
CATALOG_SCHEMA = ("source_file string, variable string, dimensions array<string>, "
                  "shape array<bigint>, fill_value double")
ATTRIBUTE_SCHEMA = ("source_file string, variable string, attribute string, type string, "
                    "text string, numbers array<double>")
TYPE_NAMES = {1: "byte", 2: "char", 3: "short", 4: "int", 5: "float", 6: "double"}


class _Stream:
    def __init__(self, f):
        self.f = f

    def take(self, n: int) -> bytes:
        b = self.f.read(n)
        if len(b) != n:
            raise ValueError("truncated NetCDF header")
        return b

    def int32(self) -> int:
        return struct.unpack(">i", self.take(4))[0]

    def offset(self, version: int) -> int:
        return struct.unpack(">q" if version == 2 else ">i", self.take(8 if version == 2 else 4))[0]

    def name(self) -> str:
        n = self.int32()
        raw = self.take(n)
        self.take((-n) % 4)
        return raw.decode("utf-8")

    def values(self, nc_type: int, count: int):
        dt = np.dtype(NC_TYPES[nc_type])
        size = dt.itemsize * count
        raw = self.take(size)
        self.take((-size) % 4)
        if nc_type == 2:
            return raw.rstrip(b"\x00").decode("utf-8", "replace")
        return np.frombuffer(raw, dtype=dt)


def _atts(s: _Stream) -> dict:
    tag, n = s.int32(), s.int32()
    if tag not in (0, NC_ATTRIBUTE):
        raise ValueError("malformed attribute list")
    out = {}
    for _ in range(n):
        name = s.name()
        nc_type = s.int32()
        out[name] = s.values(nc_type, s.int32())
    return out


def read_header(f) -> dict:
    """Dimensions, attributes and variables of a classic-layout file."""
    s = _Stream(f)
    magic = s.take(4)
    if magic[:3] != b"CDF":
        if magic == b"\x89HDF":
            raise ValueError("HDF5-based NetCDF-4 files are not supported; convert to classic")
        raise ValueError("not a NetCDF classic file")
    version = magic[3]
    if version not in (1, 2):
        raise ValueError(f"NetCDF layout version {version} is not supported")
    numrecs = s.int32()
    tag, n = s.int32(), s.int32()
    if tag not in (0, NC_DIMENSION):
        raise ValueError("malformed dimension list")
    dims = [(s.name(), s.int32()) for _ in range(n)]
    gatts = _atts(s)
    tag, n = s.int32(), s.int32()
    if tag not in (0, NC_VARIABLE):
        raise ValueError("malformed variable list")
    variables = {}
    for _ in range(n):
        name = s.name()
        dimids = [s.int32() for _ in range(s.int32())]
        atts = _atts(s)
        nc_type = s.int32()
        vsize = s.int32()
        begin = s.offset(version)
        variables[name] = {"dimids": dimids, "atts": atts, "type": nc_type,
                           "vsize": vsize, "begin": begin}
    record_dim = next((i for i, (_, size) in enumerate(dims) if size == 0), None)
    records = [v for v in variables.values() if v["dimids"] and v["dimids"][0] == record_dim]
    recsize = sum(v["vsize"] for v in records)
    if len(records) == 1:  # a record variable on its own is not padded
        recsize = int(np.prod([dims[i][1] for i in records[0]["dimids"][1:]])) * np.dtype(NC_TYPES[records[0]["type"]]).itemsize
    return {"version": version, "numrecs": numrecs, "dims": dims, "atts": gatts,
            "vars": variables, "record_dim": record_dim, "recsize": recsize}


def _shape(h: dict, var: dict) -> list[int]:
    return [h["numrecs"] if i == h["record_dim"] else h["dims"][i][1] for i in var["dimids"]]


def _unpack(values: np.ndarray, atts: dict) -> np.ndarray:
    out = values.astype(np.float64)
    if "scale_factor" in atts:
        out = out * float(atts["scale_factor"][0])
    if "add_offset" in atts:
        out = out + float(atts["add_offset"][0])
    return out


def _stored(f, h: dict, name: str, index: int | None = None) -> np.ndarray:
    """A whole variable, or its ``index``-th outermost slab, as the file has it."""
    var = h["vars"][name]
    dt = np.dtype(NC_TYPES[var["type"]])
    shape = _shape(h, var)
    inner = int(np.prod(shape[1:]))
    is_record = var["dimids"] and var["dimids"][0] == h["record_dim"]
    if index is None and is_record:
        parts = [_stored(f, h, name, i) for i in range(h["numrecs"])]
        return np.concatenate(parts) if parts else np.zeros(0, dt)
    size = (int(np.prod(shape)) if index is None else inner) * dt.itemsize
    f.seek(var["begin"] + (index or 0) * (h["recsize"] if is_record else inner * dt.itemsize))
    data = f.read(size)
    if len(data) != size:
        raise ValueError(f"the file ends within {name}")
    return np.frombuffer(data, dtype=dt)


def read_slab(f, h: dict, name: str, index: int | None = None) -> np.ndarray:
    """A whole variable, or its ``index``-th outermost slab, as float64."""
    return _unpack(_stored(f, h, name, index), h["vars"][name]["atts"])


def _fill(var: dict):
    fv = var["atts"].get("_FillValue")
    return None if fv is None or isinstance(fv, str) else float(_unpack(np.asarray(fv[:1]), var["atts"])[0])


def _readings(f, h: dict, name: str, step: int, markers: list[str]) -> np.ndarray:
    """One time step as float64, NaN where the stored value equals one of the
    variable's ``markers``."""
    atts, stored = h["vars"][name]["atts"], _stored(f, h, name, step)
    values = _unpack(stored, atts)
    for marker in markers:
        if marker in atts and not isinstance(atts[marker], str):
            values[np.isin(stored, atts[marker])] = np.nan
    return values


def list_files(path: str) -> list[str]:
    """Files under a folder (recursively), or the path itself if a file.  Names
    that begin with a dot or an underscore are no data; any other file is read,
    and rejected by the reader if it is no gridded file."""
    local = path[5:] if path.startswith("file:") else path
    if os.path.isfile(local):
        return [local]
    found = []
    for root, _, names in os.walk(local):
        found += [os.path.join(root, n) for n in names if n[0] not in "._"]
    return sorted(found)


#: Bytes of a file that one task reads.
PART_BYTES = 64 << 20

#: Values in a batch of slices handed to Spark.
BATCH_VALUES = 1 << 20


class _FilePartition(InputPartition):
    """The ``part``-th of ``parts`` equal time ranges of a file, named from the
    folder that is read."""

    def __init__(self, path: str, name: str, part: int = 0, parts: int = 1):
        super().__init__((path, part))
        self.path, self.name, self.part, self.parts = path, name, part, parts


class _FileReader(DataSourceReader):
    """Reads files, and with the option ``errors`` reports the unreadable ones."""

    part_bytes = None

    def __init__(self, options: dict):
        self.path = options["path"]
        self.errors = options.get("errors") == "true"

    def partitions(self):
        files, out = list_files(self.path), []
        root = os.path.dirname(files[0]) if len(files) == 1 else self.path.removeprefix("file:")
        for p in files:
            parts = max(1, -(-os.path.getsize(p) // self.part_bytes)) if self.part_bytes else 1
            out += [_FilePartition(p, os.path.relpath(p, root), i, parts) for i in range(parts)]
        return out


#: What reading a damaged or foreign file may raise.
UNREADABLE = (OSError, ValueError, KeyError, IndexError, struct.error)


def _failure(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"


def _slice_rows(name: str, steps: list[int], times: list[float], lon: np.ndarray, lat: np.ndarray, values: list[np.ndarray],
                fill: float | None, error: str | None, errors: bool) -> pa.RecordBatch:
    """Slices of one file as a batch."""
    def lists(arrays: list[np.ndarray]) -> pa.Array:
        offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(arrays), pa.float64()))

    n = len(steps)
    columns = {"source_file": pa.array([name] * n), "step": pa.array(steps, pa.int32()), "time_days": pa.array(times, pa.float64()),
               "longitude": lists([lon] * n), "latitude": lists([lat] * n), "rainfall": lists(values),
               "fill_value": pa.array([fill] * n, pa.float64())}
    if errors:
        columns["error"] = pa.array([error] * n, pa.string())
    return pa.RecordBatch.from_pydict(columns)


class _GridReader(_FileReader):
    def __init__(self, options: dict):
        super().__init__(options)
        self.variable = options.get("variable", "RAINFALL")
        self.lon = options.get("longitude", "LONGITUDE")
        self.lat = options.get("latitude", "LATITUDE")
        self.time = options.get("time", "TIME")
        self.part_bytes = int(options.get("partBytes", PART_BYTES))
        self.markers = ["missing_value", "_FillValue"] if options.get("masked") == "true" else ["missing_value"]

    def _slices(self, partition):
        with open(partition.path, "rb") as f:
            h = read_header(f)
            lon, lat, times = (read_slab(f, h, v) for v in (self.lon, self.lat, self.time))
            fill = _fill(h["vars"][self.variable])
            part, parts, n = partition.part, partition.parts, len(times)
            end, at_once = n * (part + 1) // parts, max(1, BATCH_VALUES // max(1, len(lon) * len(lat)))
            for t in range(n * part // parts, end, at_once):
                steps = range(t, min(t + at_once, end))
                values = [_readings(f, h, self.variable, i, self.markers) for i in steps]
                yield _slice_rows(partition.name, [i + 1 for i in steps], times[steps.start:steps.stop].tolist(), lon, lat, values,
                                  fill, None, self.errors)
            if self.errors and n == 0:
                yield self._no_slice(partition, None)

    def _no_slice(self, partition, error):
        nothing = np.zeros(0)
        return _slice_rows(partition.name, [None], [None], nothing, nothing, [nothing], None, error, True)

    def read(self, partition):
        try:
            yield from self._slices(partition)
        except UNREADABLE as e:
            if not self.errors:
                raise
            yield self._no_slice(partition, _failure(e))


class GridSlices(DataSource):
    """``spark.read.format("quadrant_grid").option("path", folder)``; options
    ``variable``, ``longitude``, ``latitude`` and ``time`` name the file's
    variables (defaults RAINFALL, LONGITUDE, LATITUDE, TIME); ``partBytes`` is how
    much of a file one task reads.  With ``masked``, fill values are NaN too.  With
    ``errors``, a column ``error`` tells why a file could not be read, or only in
    part, and every file has a row."""

    @classmethod
    def name(cls):
        return "quadrant_grid"

    def schema(self):
        return SLICE_SCHEMA + (", error string" if self.options.get("errors") == "true" else "")

    def reader(self, schema):
        return _GridReader(self.options)


class _CatalogReader(_FileReader):
    def read(self, partition):
        with open(partition.path, "rb") as f:
            h = read_header(f)
        for var_name, var in h["vars"].items():
            dims = [h["dims"][i][0] for i in var["dimids"]]
            yield (partition.name, var_name, dims, _shape(h, var), _fill(var))


class GridCatalog(DataSource):
    """``spark.read.format("quadrant_grid_catalog").option("path", folder)``."""

    @classmethod
    def name(cls):
        return "quadrant_grid_catalog"

    def schema(self):
        return CATALOG_SCHEMA

    def reader(self, schema):
        return _CatalogReader(self.options)


class _AttributeReader(_FileReader):
    def read(self, partition):
        try:
            with open(partition.path, "rb") as f:
                h = read_header(f)
        except UNREADABLE:
            if not self.errors:
                raise
            return
        for variable, atts in [(None, h["atts"]), *((name, v["atts"]) for name, v in h["vars"].items())]:
            for name, value in atts.items():
                text = isinstance(value, str)
                kind = "char" if text else TYPE_NAMES[next(k for k, t in NC_TYPES.items() if np.dtype(t) == value.dtype)]
                yield (partition.name, variable, name, kind, value if text else None, None if text else [float(v) for v in value])


class GridAttributes(DataSource):
    """``spark.read.format("quadrant_grid_attributes").option("path", folder)``.
    With ``errors``, files without a readable header are passed over; the slices
    report them."""

    @classmethod
    def name(cls):
        return "quadrant_grid_attributes"

    def schema(self):
        return ATTRIBUTE_SCHEMA

    def reader(self, schema):
        return _AttributeReader(self.options)


def read_grid(spark: SparkSession, path: str, variable: str = "RAINFALL",
              lon: str = "LONGITUDE", lat: str = "LATITUDE", time: str = "TIME", **options) -> DataFrame:
    """One row per file and time step of the gridded files under ``path``.  More
    ``options`` are those of :class:`GridSlices`."""
    spark.dataSource.register(GridSlices)
    return (spark.read.format("quadrant_grid").options(**options).option("path", path)
            .option("variable", variable).option("longitude", lon)
            .option("latitude", lat).option("time", time).load())


def grid_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Variables of every gridded file under ``path``, from headers only."""
    spark.dataSource.register(GridCatalog)
    return spark.read.format("quadrant_grid_catalog").option("path", path).load()


def grid_attributes(spark: SparkSession, path: str, **options) -> DataFrame:
    """``source_file, variable, attribute, type`` and the value, ``text`` or
    ``numbers`` as stored, of every attribute of the files under ``path``.  Those of
    a file as a whole have no variable."""
    spark.dataSource.register(GridAttributes)
    return spark.read.format("quadrant_grid_attributes").options(**options).option("path", path).load()
