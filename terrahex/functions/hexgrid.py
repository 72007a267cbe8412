"""Hexagonal cells of the H3 grid for Spark DataFrames.

The grid is that of H3 (https://h3geo.org, Apache License 2.0), whose cell ids are kept, so tables
can be joined with others that use it.  This module reaches them by a way of its own:

* A point is projected onto the plane of its nearest icosahedron face.  Places in that plane are complex numbers.
* The hexagons' centres are the Eisenstein integers ``a + b*w`` with ``w = exp(120 degrees)``.  Each finer
  resolution multiplies them by a number of norm 7, so a cell's digits are remainders modulo that number,
  and coarser cells are exact quotients.
* A cell's base cell can be seen from several faces.  How far its digits turn between their views comes from the geometry.

All of it is vectorised numpy in pandas UDFs.  Callers index distinct places and join the cells back,
so the Python work grows with the number of places.  Parent cells are bit operations in Spark SQL.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code inside the UDFs so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Centres of the 20 icosahedron faces as H3 lays them, latitude and longitude in radians.
FACE_CENTRES = (
    (0.803582649718989942, 1.248397419617396099),
    (1.307747883455638156, 2.536945009877921159),
    (1.054751253523952054, -1.347517358900396623),
    (0.600191595538186799, -0.450603909469755746),
    (0.491715428198773866, 0.401988202911306943),
    (0.172745327415618701, 1.678146885280433686),
    (0.605929321571350690, 2.953923329812411617),
    (0.427370518328979641, -1.888876200336285401),
    (-0.079066118549212831, -0.733429513380867741),
    (-0.230961644455383637, 0.506495587332349035),
    (0.079066118549212831, 2.408163140208925497),
    (0.230961644455383637, -2.635097066257444203),
    (-0.172745327415618701, -1.463445768309359553),
    (-0.605929321571350690, -0.187669323777381622),
    (-0.427370518328979641, 1.252716453253507838),
    (-0.600191595538186799, 2.690988744120037492),
    (-0.491715428198773866, -2.739604450678486295),
    (-0.803582649718989942, -1.893195233972397139),
    (-1.307747883455638156, -0.604647643711872080),
    (-1.054751253523952054, 1.794075294689396615),
)

#: Azimuth in radians, from each face's centre, of the first axis of its hexagons.
FACE_AXIS_AZIMUTHS = (
    5.619958268523939882, 5.760339081714187279, 0.780213654393430055,
    0.430469363979999913, 6.130269123335111400, 2.692877706530642877,
    2.982963003477243874, 3.532912002790141181, 3.494305004259568154,
    3.003214169499538391, 5.930472956509811562, 0.138378484090254847,
    0.448714947059150361, 0.158629650112549365, 5.891865957979238535,
    2.711123289609793325, 3.294508837434268316, 3.804819692245439833,
    3.664438879055192436, 2.361378999196363184,
)

#: H3's 122 base cells in order: the face that each belongs to, and its place there along the three axes.
#: Cells two steps from the centre are the icosahedron's corners; they are pentagons.
BASE_CELLS = (
    "1:100 2:110 1:000 2:100 0:200 1:110 1:001 2:000 0:100 2:010 1:010 1:011 3:100 3:110 11:200 4:100 "
    "0:000 6:010 0:001 2:011 7:001 2:001 0:110 6:001 10:200 6:000 3:000 11:100 4:110 3:010 0:011 4:000 "
    "5:010 0:010 7:010 6:110 7:000 10:100 12:200 6:101 7:101 4:001 3:001 3:011 4:010 6:100 11:000 8:001 "
    "5:001 14:200 5:000 12:100 5:110 4:011 7:110 7:100 11:010 10:000 13:200 10:001 11:001 9:010 8:010 6:200 "
    "8:000 9:001 14:100 5:101 11:011 8:101 5:100 12:000 7:200 12:010 10:010 9:000 13:100 16:001 10:011 15:010 "
    "16:010 9:110 8:110 5:200 8:100 14:000 9:101 14:001 17:001 12:001 16:000 12:011 15:001 15:110 9:100 15:000 "
    "13:000 8:200 13:010 16:110 19:010 14:010 14:011 17:010 13:001 17:000 16:100 9:200 19:110 15:100 13:011 18:001 "
    "19:001 17:100 19:000 18:010 17:110 15:200 19:100 18:000 18:110 18:100"
).split()

#: Distance of neighbouring base cells in the plane that touches a face of the unit sphere.
STEP = 0.38196601125010500003

#: Mean area of a cell of resolution 8 in km2.
CELL_AREA_KM2_RES8 = 0.74

#: The digit of each direction, from the first axis on in turns of 60 degrees, and its Eisenstein integer.
DIGITS = np.array([4, 6, 2, 3, 1, 5])
STEPS = np.array([(1, 0), (1, 1), (0, 1), (-1, 0), (-1, -1), (0, -1)])
W = np.exp(2j * np.pi / 3)
SIXTH = np.exp(1j * np.pi / 3 * np.arange(6))
#: What odd and even resolutions multiply the one before by, and the remainder of ``w`` modulo that number.
FACTORS = {1: ((2, -1), 2), 0: ((3, 1), 4)}
SCALE = np.cumprod([1, *(complex(a + b * W) for r in range(1, 16) for (a, b), _ in [FACTORS[r % 2]])])
#: Directions of a pentagon's five neighbours, counterclockwise from its own face; the sixth is missing.
PENTAGON = np.array([3, 5, 0, 1, 2])


def _times(a, b, factor):
    """The product of Eisenstein integers; ``w * w = -1 - w``."""
    c, d = factor
    return a * c - b * d, a * d + b * c - b * d


def _vectors(lat, lng):
    return np.stack([np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)], -1)


def _frames():
    """Each face's centre on the unit sphere and the two axes of its plane."""
    (lat, lng), azimuth = np.array(FACE_CENTRES).T, np.array(FACE_AXIS_AZIMUTHS)[:, None]
    centre = _vectors(lat, lng)
    north, east = _vectors(lat + np.pi / 2, lng), _vectors(0 * lat, lng + np.pi / 2)
    first = np.cos(azimuth) * north + np.sin(azimuth) * east
    return centre, first, np.cross(centre, first)


CENTRES, FIRST, SECOND = _frames()


def _on_plane(face, points):
    """Where rays through points of the sphere meet the plane of a face, in steps of base cells."""
    dot = lambda axis: (points * axis[face]).sum(-1)
    return (dot(FIRST) + 1j * dot(SECOND)) / dot(CENTRES) / STEP


def _on_sphere(face, z):
    z = np.asarray(z)[..., None] * STEP
    points = CENTRES[face] + z.real * FIRST[face] + z.imag * SECOND[face]
    return points / np.linalg.norm(points, axis=-1, keepdims=True)


def _views():
    """Which base cell each face sees at each place, and how its digits turn.

    ``base[face, place]`` and ``turns[face, place, digit]`` lead from a face's view to the cell's own; turns depend
    on the first digit other than 0, as pentagons lack a direction.  ``seen[base]`` lists the views of a base cell as
    (face, place, turns back by the first digit in the cell's own view); -1 marks what a view can't show.
    """
    home = np.array([int(c.split(":")[0]) for c in BASE_CELLS])
    at = np.array([[int(x) for x in c.split(":")[1]] for c in BASE_CELLS]) @ np.array([1, W, W * W])
    centres = _on_sphere(home, at)
    base, turns = np.zeros((20, 25), int), np.zeros((20, 25, 7), int)
    seen = [[] for _ in BASE_CELLS]
    for face in range(20):
        for a, b in ((a, b) for a in range(-2, 3) for b in range(-2, 3) if abs(a - b) <= 2):
            place, z = 5 * a + b + 12, a + b * W
            own = int((centres @ _on_sphere(face, z)).argmax())
            back = np.zeros(7, int)
            if abs(at[own]) > 1.9:
                axis, h, f = centres[own], CENTRES[home[own]], CENTRES[face]
                angle = np.arctan2(axis @ np.cross(h, f), h @ f - (axis @ h) * (axis @ f))
                sector, inward = round(angle / (2 * np.pi / 5)), round(np.angle(-z) / (np.pi / 3))
                for direction, digit in enumerate(DIGITS):
                    aside = (direction - inward + 3) % 6 - 3
                    turns[face, place, digit] = (PENTAGON[(sector + aside) % 5] - direction) % 6
                back[1] = -1
                for i, direction in enumerate(PENTAGON):
                    aside = (i - sector + 2) % 5 - 2
                    back[DIGITS[direction]] = (inward + aside - direction) % 6 if abs(aside) < 2 else -1
            else:
                ahead = _on_plane(home[own], _on_sphere(face, np.array([z, z + 1e-4])))
                turn = round(np.angle(ahead[1] - ahead[0]) / (np.pi / 3)) % 6
                turns[face, place], back = turn, np.full(7, -turn % 6)
            base[face, place] = own
            seen[own].append((face, z, back))
    most = max(map(len, seen))
    seen = [s + [(s[0][0], s[0][1], np.full(7, -1))] * (most - len(s)) for s in seen]
    return base, turns, *(np.array([[v[i] for v in s] for s in seen]) for i in range(3))


BASE, TURNS, SEEN_FACE, SEEN_AT, SEEN_TURNS = _views()
#: Each digit after so many turns of 60 degrees.
TURNED = np.zeros((6, 7), int)
TURNED[:, DIGITS] = DIGITS[np.add.outer(np.arange(6), np.arange(6)) % 6]


def _nearest(z):
    """The Eisenstein integer nearest to each complex number: one of the four corners around it."""
    b = z.imag / W.imag
    low = np.floor(np.stack([z.real + b / 2, b])).astype(np.int64)
    corners = low[:, None] + np.array([[0, 1, 0, 1], [0, 0, 1, 1]])[:, :, None]
    best = np.abs(corners[0] + corners[1] * W - z).argmin(0)
    return corners[:, best, np.arange(len(z))]


def _cells_at(points, res: int):
    """Ids of the cells that hold points of the unit sphere."""
    face = (points @ CENTRES.T).argmax(1)
    a, b = _nearest(_on_plane(face, points) * SCALE[res])
    digits, lead = [], np.zeros(len(face), int)
    for r in range(res, 0, -1):
        factor, w = FACTORS[r % 2]
        digit_of, step_of = np.zeros(7, int), np.zeros((7, 2), int)
        remainders = (STEPS @ (1, w)) % 7
        digit_of[remainders], step_of[remainders] = DIGITS, STEPS
        remainder = (a + b * w) % 7
        digits.append(digit_of[remainder])
        lead = np.where(remainder > 0, digits[-1], lead)
        # Dividing by a number of norm 7 is multiplying by its conjugate, that of the other resolutions.
        a, b = (x // 7 for x in _times(a - step_of[remainder, 0], b - step_of[remainder, 1], FACTORS[1 - r % 2][0]))
    place = 5 * a + b + 12
    turns = TURNS[face, place, lead]
    cells = (1 << 59 | res << 52 | (1 << 3 * (15 - res)) - 1) + (BASE[face, place] << 45)
    for r, digit in zip(range(res, 0, -1), digits):
        cells += TURNED[turns, digit] << 3 * (15 - r)
    return cells


def cells_of(lat, lng, res: int):
    """Ids of the cells that hold points in degrees, as integers; -1 where a point is missing or out of range."""
    lat, lng = np.asarray(lat, float), np.asarray(lng, float)
    good = (np.abs(lat) <= 90) & (np.abs(lng) <= 180)
    return np.where(good, _cells_at(_vectors(*np.radians(np.where(good, [lat, lng], 0))), res), -1)


def _centres(cells):
    """The face that holds each cell's centre, the centre's place in its plane, and the cell's resolution."""
    res, base = cells >> 52 & 15, cells >> 45 & 127
    step_of = np.zeros((8, 2), int)
    step_of[DIGITS] = STEPS
    a, b, lead = (np.zeros(len(cells), np.int64) for _ in range(3))
    for r in range(1, int(res.max(initial=0)) + 1):
        digit = np.where(r <= res, cells >> 3 * (15 - r) & 7, 0)
        finer = _times(a, b, FACTORS[r % 2][0])
        a, b = (np.where(r <= res, x + step_of[digit, i], old) for i, (x, old) in enumerate(zip(finer, (a, b))))
        lead = np.where(lead == 0, digit, lead)
    turns = SEEN_TURNS[base, :, lead]
    z = SEEN_AT[base] + ((a + b * W) / SCALE[res])[:, None] * SIXTH[turns]
    # A face ends one step from its centre; the view that is deepest inside its face is the true one.
    outside = (z[..., None] * SIXTH[[1, 3, 5]].conj()).real.max(-1)
    best = np.where(turns < 0, np.inf, outside).argmin(1)
    return SEEN_FACE[base, best], z[np.arange(len(cells)), best], res


def _degrees(points):
    return np.degrees(np.arcsin(np.clip(points[..., 2], -1, 1))), np.degrees(np.arctan2(points[..., 1], points[..., 0]))


def centres_of(cells):
    """Latitudes and longitudes in degrees of cells' centres; NaN for ids below 0."""
    face, z, _ = _centres(np.maximum(cells, 0))
    return tuple(np.where(cells >= 0, x, np.nan) for x in _degrees(_on_sphere(face, z)))


def neighbours_of(cells):
    """For each cell, the six cells around it; those of a pentagon name one twice or itself."""
    face, z, res = _centres(cells)
    around = _on_sphere(face[:, None], z[:, None] + SIXTH / SCALE[res][:, None])
    out = np.empty((len(cells), 6), np.int64)
    for r in np.unique(res):
        out[res == r] = _cells_at(around[res == r].reshape(-1, 3), int(r)).reshape(-1, 6)
    return out


def to_text(cells) -> list[str | None]:
    return [format(c, "x") if c >= 0 else None for c in cells.tolist()]


def _from_text(cells: pd.Series):
    return np.array([int(c, 16) if c else -1 for c in cells], np.int64)


_POINT = T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lng", T.DoubleType())])


@F.pandas_udf(_POINT)
def _centre_udf(cell: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(dict(zip(("lat", "lng"), centres_of(_from_text(cell)))))


def latlng_to_cell(lat: Column, lng: Column, res: int = 8) -> Column:
    """H3 cell (15 lower-case hex digits) of points in degrees; NULL where missing or out of range."""

    @F.pandas_udf(T.StringType())
    def cell_of(lat: pd.Series, lng: pd.Series) -> pd.Series:
        return pd.Series(to_text(cells_of(lat.to_numpy(float, na_value=np.nan), lng.to_numpy(float, na_value=np.nan), res)), dtype=object)

    return cell_of(lat.cast("double"), lng.cast("double"))


def cell_centre(cell: Column) -> Column:
    """Struct (lat, lng) of the centre of an H3 cell string."""
    return _centre_udf(cell)


def with_cell(df, lat: str, lng: str, out: str = "cell_id", res: int = 8, centre: tuple[str, str] | None = None):
    """Adds the H3 cell of (lat, lng) as ``out`` and optionally its centre columns."""
    df = df.withColumn(out, latlng_to_cell(F.col(lat), F.col(lng), res))
    if centre is not None:
        df = with_cell_centre(df, out, centre[0], centre[1])
    return df


def with_cell_centre(df, cell: str, lat_out: str = "cell_lat", lng_out: str = "cell_lon", res: int | None = None):
    """Adds the centre of the cell held in ``cell`` (any resolution)."""
    tmp = "__centre"
    df = df.withColumn(tmp, cell_centre(F.col(cell)))
    return df.withColumns({lat_out: F.col(f"{tmp}.lat"), lng_out: F.col(f"{tmp}.lng")}).drop(tmp)


def parent_cell(cell: Column, child_res: int, parent_res: int) -> Column:
    """H3 parent of a cell string: set the resolution and blank the finer digits."""
    h = F.conv(cell, 16, 10).cast("long")
    blanks = (1 << (3 * (15 - parent_res))) - 1
    keep = ~(blanks | (15 << 52)) & ((1 << 64) - 1)
    if keep >= (1 << 63):
        keep -= 1 << 64
    p = h.bitwiseAND(F.lit(keep)).bitwiseOR(F.lit((parent_res << 52) | blanks))
    return F.lower(F.hex(p))


#: Base cells that are pentagons; they and their central descendants have no child with digit 1.
PENTAGONS = (4, 14, 24, 38, 49, 58, 63, 72, 83, 97, 107, 117)


def child_cells(cell: Column, parent_res: int) -> Column:
    """The cells one resolution finer within a cell: seven, or six within a pentagon."""
    h = F.conv(cell, 16, 10).cast("long")
    place = 3 * (14 - parent_res)  # of the children's digit
    open_digit = h.bitwiseAND(F.lit(~((15 << 52) | (7 << place)))).bitwiseOR(F.lit((parent_res + 1) << 52))
    children = F.transform(F.array(*[F.lit(d) for d in range(7)]), lambda d: F.lower(F.hex(open_digit.bitwiseOR(d.cast("long") * F.lit(1 << place)))))
    digits = F.shiftright(h, place + 3).bitwiseAND(F.lit((1 << (3 * parent_res)) - 1))
    pentagon = (digits == 0) & F.shiftright(h, 45).bitwiseAND(F.lit(127)).isin(*PENTAGONS)
    return F.when(pentagon, F.concat(F.slice(children, 1, 1), F.slice(children, 3, 5))).otherwise(children)


def with_neighbors(df, cell: str, out: str = "neighbor_id", ring_out: str = "ring", k: int = 2):
    """One row per cell and other cell within ``k`` rings; each ring is what touches the last one."""

    @F.pandas_udf("array<struct<cell:string,ring:int>>")
    def disk(cell: pd.Series) -> pd.Series:
        cells = _from_text(cell)
        rings = [{c: 0} if c >= 0 else {} for c in cells.tolist()]
        for ring in range(1, k + 1):
            last = np.array(sorted({c for seen in rings for c, r in seen.items() if r == ring - 1}), np.int64)
            near = dict(zip(last.tolist(), neighbours_of(last).tolist()))
            for seen in rings:
                for c in [c for c, r in seen.items() if r == ring - 1]:
                    for other in near[c]:
                        seen.setdefault(other, ring)
        return pd.Series([[{"cell": format(c, "x"), "ring": r} for c, r in seen.items() if r] for seen in rings])

    near = F.explode(disk(F.col(cell)))
    return df.withColumn("__near", near).withColumns({out: F.col("__near.cell"), ring_out: F.col("__near.ring")}).drop("__near")


@F.pandas_udf(T.ArrayType(_POINT))
def _boundary_udf(cell: pd.Series) -> pd.Series:
    cells = _from_text(cell)
    face, z, res = _centres(np.maximum(cells, 0))
    corners = z[:, None] + SIXTH[[0, 1, 2, 3, 4, 5, 0]] * np.exp(1j * np.pi / 6) / np.sqrt(3) / SCALE[res][:, None]
    lat, lng = _degrees(_on_sphere(face[:, None], corners))
    return pd.Series([[{"lat": a, "lng": b} for a, b in zip(*x)] if c >= 0 else None for c, *x in zip(cells, lat.tolist(), lng.tolist())])


def cell_boundary(cell: Column) -> Column:
    """Closed ring of a cell's corners as (lat, lng) structs: seven points, the first one repeated last.

    Corners lie in the plane of the face that holds the centre; pentagons and cells cut by a face's edge get a
    hexagonal approximation.
    """
    return _boundary_udf(cell)
