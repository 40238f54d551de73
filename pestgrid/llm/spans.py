"""Pattern matches with their positions, by built-in functions alone and in about linear time.

The pieces of text between the matches tell where each match begins. Running totals of their
lengths are summed in blocks, so that a text with very many matches stays fast.

All functions take and return SQL expressions as text: nested lambdas are parsed in one go,
where building them function by function would take seconds.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

#: Numbers summed in one go.
BLOCK = 256
_FAR = 2**31 - 1


def literal(value: str) -> str:
    """A string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def bound(value: str, name: str, body: str) -> str:
    """``body`` with ``name`` for a value that is computed once, however often ``body`` refers to it."""
    return f"get(transform(array({value}), {name} -> {body}), 0)"


def running(numbers: str, combine: Callable[[str, str], str], start: int) -> str:
    """``combine`` (a sum, or the lesser or greater of two) over the first 1, 2, 3 ... numbers of an int array."""
    last = lambda results: f"coalesce(try_element_at({results}, -1), {start})"
    within = lambda part: (f"aggregate({part}, cast(array() as array<int>), "
                           f"(run_results, run_n) -> concat(run_results, array({combine(last('run_results'), 'run_n')})))")
    blocks = (f"transform(sequence(0, (size(run_all) - 1) div {BLOCK}), "
              f"run_i -> {within(f'slice(run_all, cast(run_i * {BLOCK} + 1 as int), {BLOCK})')})")
    so_far = f"aggregate(run_blocks, array({start}), (run_so_far, run_b) -> concat(run_so_far, array({combine(last('run_so_far'), last('run_b'))})))"
    shifted = bound("get(run_offsets, run_k)", "run_offset", f"transform(run_block, run_x -> {combine('run_offset', 'run_x')})")
    joined = bound(so_far, "run_offsets", f"flatten(transform(run_blocks, (run_block, run_k) -> {shifted}))")
    return bound(numbers, "run_all", f"if(size(run_all) <= {BLOCK}, {within('run_all')}, {bound(blocks, 'run_blocks', joined)})")


def _parts(text: str, pattern: str) -> str:
    return f"named_struct('pieces', split({text}, {literal(pattern)}, -1), 'matches', regexp_extract_all({text}, {literal(pattern)}, 0))"


def located(text: str, pattern: str, near: int = 0) -> str:
    """All matches of a pattern in a non-null text, leftmost first and non-overlapping.

    Each is a struct of ``start`` and ``end`` (code points, end exclusive), ``match``, and up to ``near``
    characters ``before`` and ``after`` it that belong to no other match. The pattern must not match empty text."""
    lengths = "transform(loc.matches, (loc_m, loc_i) -> length(get(loc.pieces, loc_i)) + length(loc_m))"
    spans = bound(running(lengths, lambda a, b: f"{a} + {b}", 0), "ends", f"""transform(loc.matches, (loc_m, loc_i) -> named_struct(
        'start', get(ends, loc_i) - length(loc_m), 'end', get(ends, loc_i), 'match', loc_m,
        'before', right(get(loc.pieces, loc_i), {near}), 'after', left(get(loc.pieces, loc_i + 1), {near})))""")
    # Most texts have no match and need only the first pass.
    return (f"if({text} rlike {literal(pattern)}, {bound(_parts(text, pattern), 'loc', spans)}, "
            "cast(array() as array<struct<start:int,end:int,match:string,before:string,after:string>>))")


def replaced(text: str, pattern: str, name: str, chosen: str, by: str) -> str:
    """A non-null text with those matches of a pattern replaced for which ``chosen`` holds; it calls the match ``name``."""
    piece = bound("get(rep.matches, rep_i)", name,
                  f"concat(rep_x, case when {name} is null then '' when {chosen} then {literal(by)} else {name} end)")
    joined = f"array_join(transform(rep.pieces, (rep_x, rep_i) -> {piece}), '')"
    return f"if({text} rlike {literal(pattern)}, {bound(_parts(text, pattern), 'rep', joined)}, {text})"


def merged(base: str, added: str, kinds: Sequence[str]) -> str:
    """``base`` spans and those ``added`` spans that overlap none of them, by start and then kind.

    Both are arrays of one struct type with at least ``start``, ``end`` and ``kind``."""
    ranks = f"array({', '.join(map(literal, kinds))})"
    placed = lambda spans, own: (f"transform({spans}, mer_s -> named_struct('start', mer_s.start, 'rank', array_position({ranks}, mer_s.kind), "
                                 f"'own', {own}, 'span', mer_s))")
    # The farthest end of the base spans so far, and from the other side their next start.
    ends = running("transform(mer_all, mer_s -> if(mer_s.own, mer_s.span.end, 0))", lambda a, b: f"greatest({a}, {b})", 0)
    starts = running(f"reverse(transform(mer_all, mer_s -> if(mer_s.own, mer_s.start, {_FAR})))", lambda a, b: f"least({a}, {b})", _FAR)
    apart = bound(f"named_struct('ends', {ends}, 'starts', reverse({starts}))", "mer_near", """filter(mer_all, (mer_s, mer_i) ->
        mer_s.own or (get(mer_near.ends, mer_i) <= mer_s.start and get(mer_near.starts, mer_i) >= mer_s.span.end))""")
    both = f"array_sort(concat({placed('mer.base', 'true')}, {placed('mer.added', 'false')}))"
    chosen = bound(both, "mer_all", f"if(size(mer.added) = 0, mer_all, {apart})")
    return bound(f"named_struct('base', {base}, 'added', {added})", "mer", f"transform({chosen}, mer_s -> mer_s.span)")


def listed(spans: str) -> str:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return f"array_join(transform({spans}, lis_s -> concat_ws(':', lis_s.kind, lis_s.start, lis_s.end)), ',')"
