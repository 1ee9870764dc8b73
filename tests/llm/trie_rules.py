"""Pure-Python reference implementation of the prefix trie, used to verify the Spark job."""

import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence

Turn = tuple[str, str]


def group_turns_by_conversation(rows: Iterable[Sequence]) -> dict[int, list[Turn]]:
    """Group ``(conv_id, turn, role, text)`` rows into an ordered list of turns per conversation."""
    conversations = defaultdict(list)
    sortable_rows = [
        (turn is not None, turn or 0, role or "", text or "", conv_id)
        for conv_id, turn, role, text in rows
    ]
    for _, _, role, text, conv_id in sorted(
        row for row in sortable_rows if row[-1] is not None
    ):
        conversations[conv_id].append((role, text))
    return dict(conversations)


def reference_trie_rows(conversations: Mapping[int, Sequence[Turn]]) -> list[tuple]:
    """Compute the expected trie report rows by enumerating every prefix."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)

    def build_row(prefix: tuple[Turn, ...]) -> tuple:
        subtree = [node for node in ids_by_prefix if node[: len(prefix)] == prefix]
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids_by_prefix[prefix]
            if len(conversations[conv_id]) == len(prefix)
        )
        return (
            ids_by_prefix[prefix][0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
            len(ids_by_prefix[prefix]),
            child_counts[prefix],
            sum(not child_counts[node] for node in subtree),
            sum(
                (len(ids_by_prefix[node]) - 1) * len(node[-1][1].encode())
                for node in subtree
                if node
            ),
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )

    return sorted(map(build_row, ids_by_prefix))
