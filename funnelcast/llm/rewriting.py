"""Spark SQL expression builders for replacing many regex matches in one pass, each with its own value.

``regexp_extract_all`` returns the matches of a pattern and ``split`` the gaps around them, so a text can be
reassembled from gaps and replacements in time linear in its length.
"""

_BLOCK_BITS = 8


def let(body: str, **bindings: str) -> str:
    """Bind names for use in ``body``, in order. Each value is evaluated once, even if a lambda uses it many times."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def interleave(gaps: str, segments: str) -> str:
    """Build SQL that concatenates alternating gaps and segments into one string, starting with the first gap."""
    return f"array_join(zip_with({gaps}, {segments}, (_gap, _piece) -> concat_ws('', _gap, _piece)), '')"


def piece_end_offsets(gaps: str, segments: str) -> str:
    """Build SQL for the character offset at which each segment ends in the output of ``interleave``.

    Prefix sums are computed in blocks, since a plain running sum would copy its whole array at every step.
    """

    def sum_slice(values: str, start: str, count: str) -> str:
        return f"aggregate(slice({values}, {start} + 1, {count}), 0, (_sum, _number) -> _sum + _number)"

    block_size = 1 << _BLOCK_BITS
    block_index = f"shiftright(_at, {_BLOCK_BITS})"
    partial_block_sum = sum_slice(
        "_lengths", f"{block_index} * {block_size}", f"_at % {block_size} + 1"
    )
    full_block_sum = sum_slice("_lengths", f"_at * {block_size}", str(block_size))
    return let(
        f"transform({segments}, (_piece, _at) -> {sum_slice('_blocks', '0', block_index)} + {partial_block_sum})",
        _lengths=f"zip_with({gaps}, {segments}, (_gap, _piece) -> length(_gap) + coalesce(length(_piece), 0))",
        _blocks=f"transform(sequence(0, shiftright(size(_lengths), {_BLOCK_BITS})), _at -> {full_block_sum})",
    )
