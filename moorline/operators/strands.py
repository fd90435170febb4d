"""Split one day of pings from a shared MMSI into strands (physically plausible tracks).

Positions are unit vectors. Each strand's latest ping, its tip, is indexed in a k-d tree whose cells
split when full and store the timestamp of their oldest tip. A nearest-neighbour search starts at
the ping and prunes any cell that is farther than the best match so far, or than its oldest tip
could have travelled. The result is exact, and its cost is nearly independent of the strand count.
"""

import math
from collections.abc import Sequence

from moorline.functions.geo import EARTH_RADIUS_KM, KM_PER_NAUTICAL_MILE
from moorline.functions.times import HOUR

# Strands whose distances differ by no more than a millimetre are treated as tied.
_TIE_TOLERANCE_RADIANS = 1e-6 / EARTH_RADIUS_KM

_CELL_TIPS = 12


class _Cell:
    """A k-d tree node that stores ``tips``, oldest first, or splits into ``halves`` at ``middle``."""

    __slots__ = ("axis", "box", "halves", "middle", "oldest", "parent", "tips")

    def __init__(
        self, box: list[tuple[float, float]], axis: int, parent: "_Cell | None"
    ) -> None:
        self.box = box
        self.axis = axis
        self.parent = parent
        self.middle = sum(box[axis]) / 2
        self.tips: dict[int, tuple[int, Sequence[float]]] = {}
        self.halves: list[_Cell] = []
        self.oldest = math.inf

    def add(self, strand_id: int, timestamp: int, position: Sequence[float]) -> None:
        """Insert a tip, which must be no older than any tip already in its leaf cell."""
        cell = self
        while cell.halves:
            cell = cell.halves[position[cell.axis] >= cell.middle]
        cell.tips[strand_id] = timestamp, position
        cell.note_oldest()
        low, high = cell.box[cell.axis]
        if len(cell.tips) > _CELL_TIPS and high - low > _TIE_TOLERANCE_RADIANS:
            for bounds in ((low, cell.middle), (cell.middle, high)):
                box = [*cell.box[: cell.axis], bounds, *cell.box[cell.axis + 1 :]]
                cell.halves.append(_Cell(box, (cell.axis + 1) % 3, cell))
            tips, cell.tips = cell.tips, {}
            for tip_strand_id, tip in tips.items():
                cell.add(tip_strand_id, *tip)

    def note_oldest(self) -> None:
        """Update ``oldest`` on this cell and its ancestors after the tips have changed."""
        cell, (oldest, _) = self, next(iter(self.tips.values()), (math.inf, None))
        while cell.oldest != oldest:
            cell.oldest = oldest
            if cell.parent:
                cell = cell.parent
                oldest = min(cell.halves[0].oldest, cell.halves[1].oldest)


class TrackSplitter:
    """Assigns pings to strands that never exceed ``max_knots``. Pings must be in time order."""

    def __init__(self, max_knots: float) -> None:
        self._radians_per_micro = (
            max_knots * KM_PER_NAUTICAL_MILE / EARTH_RADIUS_KM / HOUR
        )
        self._globe = _Cell([(-1.0, 1.0)] * 3, 0, None)
        self._count = 0

    def take(self, timestamp: int, position: Sequence[float]) -> int:
        """Assign a ping to the nearest reachable strand, or a new one, and return the strand id."""
        if nearest := self._nearest_in_reach(timestamp, position):
            strand_id = min(nearest)
            del nearest[strand_id].tips[strand_id]
            nearest[strand_id].note_oldest()
        else:
            strand_id = self._count = self._count + 1
        self._globe.add(strand_id, timestamp, position)
        return strand_id

    def _nearest_in_reach(
        self, timestamp: int, position: Sequence[float]
    ) -> dict[int, _Cell]:
        """Return the reachable strands tied for nearest, as a mapping from strand id to cell."""
        max_speed, candidates, search_radius = self._radians_per_micro, [], math.inf
        stack = [(0.0, self._globe)]
        while stack:
            lower_bound, cell = stack.pop()
            if (
                lower_bound > search_radius
                or lower_bound > (timestamp - cell.oldest) * max_speed
            ):
                continue
            while cell.halves:
                offset = position[cell.axis] - cell.middle
                far_child, cell = cell.halves[offset < 0], cell.halves[offset >= 0]
                if far_child.oldest <= timestamp:
                    stack.append((max(lower_bound, abs(offset)), far_child))
            for strand_id, (tip_timestamp, tip_position) in cell.tips.items():
                if (chord := math.dist(position, tip_position)) <= search_radius:
                    arc = 2 * math.asin(min(chord / 2, 1))
                    if arc <= (timestamp - tip_timestamp) * max_speed:
                        candidates.append((arc, strand_id, cell))
                        search_radius = min(search_radius, arc + _TIE_TOLERANCE_RADIANS)
        return {
            strand_id: cell
            for arc, strand_id, cell in candidates
            if arc <= search_radius
        }
