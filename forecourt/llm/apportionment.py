"""Weighted apportionment of a total into fractional shares or integer seat counts."""

from collections.abc import Sequence
from fractions import Fraction
from heapq import heapify, heappop, heappush


def allocate_capped_shares(
    total: float, weights: Sequence[float], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate ``total`` in proportion to ``weights``, redistributing any excess over ``caps``.

    Zero weights get no share. If the remaining caps sum to less than the total, each gets its cap.
    """
    weights = [Fraction(weight) for weight in weights]
    shares = [Fraction(0)] * len(weights)
    remaining_total = Fraction(total)
    remaining_weight = sum(weights)
    parties = (party for party, weight in enumerate(weights) if weight > 0)
    for party in sorted(parties, key=lambda party: caps[party] / weights[party]):
        shares[party] = min(
            Fraction(caps[party]), remaining_total * weights[party] / remaining_weight
        )
        remaining_total -= shares[party]
        remaining_weight -= weights[party]
    return shares


def allocate_sainte_lague(
    seats: int, votes: Sequence[float], caps: Sequence[int]
) -> list[int]:
    """Allocate seats using the Sainte-Laguë method with per-party caps.

    Each seat goes to the party with the highest quotient ``votes / (2 * allocated + 1)`` among
    those below their cap. Ties go to the lowest index, and seats with no eligible party stay
    unallocated. All but about one seat per party are allocated up front, so the running time does
    not grow with the number of seats.
    """
    # Rounding the shares of a smaller total gives an intermediate state of the seat-by-seat method.
    initial_shares = allocate_capped_shares(
        max(0, seats - len(votes) // 2 - 1), votes, caps
    )
    allocated = [int(share + Fraction(1, 2)) for share in initial_shares]

    def make_heap_entry(party: int) -> tuple[Fraction, int]:
        return -Fraction(votes[party]) / (2 * allocated[party] + 1), party

    heap = [
        make_heap_entry(party)
        for party, cap in enumerate(caps)
        if votes[party] and allocated[party] < cap
    ]
    heapify(heap)
    for _ in range(seats - sum(allocated)):
        if not heap:
            break
        _, party = heappop(heap)
        allocated[party] += 1
        if allocated[party] < caps[party]:
            heappush(heap, make_heap_entry(party))
    return allocated
