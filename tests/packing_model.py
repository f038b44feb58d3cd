"""Unit-by-unit model of next-fit tote packing, used as the brute-force reference in tests."""

from __future__ import annotations


def pack_units(lines, wcap=22_000, vcap=350_000):
    """lines: [(line_id, weight or None, volume, qty)] in packing order of one group.

    Returns {(line_id, tote): units}. A unit joins the open tote when both
    loads stay at or under the caps; a NULL weight never fits and blocks the
    tote it lands in.
    """
    tote, w_load, v_load, blocked = 1, 0, 0, False
    out = {}
    for line_id, w, v, q in lines:
        for _ in range(q):
            fits = (not blocked and w is not None and w_load + w <= wcap and v_load + v <= vcap)
            if fits:
                w_load += w
                v_load += v
            else:
                tote += 1
                blocked = w is None
                w_load = 0 if w is None else w
                v_load = v
            out[(line_id, tote)] = out.get((line_id, tote), 0) + 1
    return out


def pack_units_float(lines, wcap=22.0, vcap=0.035):
    """The same with double loads: weight in kg (grams / 1000.0), volume volume_e7 / 1e7."""
    tote, w_load, v_load, blocked = 1, 0.0, 0.0, False
    out = {}
    for line_id, w, v, q in lines:
        wf = None if w is None else w / 1000.0
        vf = v / 10000000.0
        for _ in range(q):
            if not blocked and wf is not None and w_load + wf <= wcap and v_load + vf <= vcap:
                w_load = w_load + wf
                v_load = v_load + vf
            else:
                tote += 1
                blocked = wf is None
                w_load = 0.0 if wf is None else 0.0 + wf
                v_load = 0.0 + vf
            out[(line_id, tote)] = out.get((line_id, tote), 0) + 1
    return out
