"""K-way merge of sorted runs using a loser tree, with one comparison per tree level."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, TypeVar

Item = TypeVar("Item")


def merge_sorted(
    runs: Sequence[Iterable[Item]], key: Callable[[Item], Any]
) -> Iterator[Item]:
    """Merge the sorted `runs` by `key`. The merge is stable: on a tie, the earlier run comes first.

    Each internal node stores the loser of its comparison. After the winner is yielded, the next item from its run is
    compared only with the losers on its leaf-to-root path. Only one item per run is held in memory at a time.
    """
    iterators = [iter(run) for run in runs]
    num_runs = len(iterators)
    if not num_runs:
        return

    def read_next_entry(run_index: int) -> tuple:
        """Return the run's next entry as (exhausted, key, run index, item), so that exhausted runs sort last."""
        for item in iterators[run_index]:
            return False, key(item), run_index, item
        return True, None, run_index, None

    winners = [()] * num_runs + [
        read_next_entry(run_index) for run_index in range(num_runs)
    ]
    losers = [()] * num_runs
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])

    winner = winners[1]
    while not winner[0]:
        _, _, run_index, item = winner
        yield item
        winner = read_next_entry(run_index)
        node = (num_runs + run_index) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2
