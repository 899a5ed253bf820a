"""Analyses implemented as DataFrame transformations.

Parameter names indicate the expected pipeline stage: `filings` is raw input, `master` is the output of
`panel.build_master`, `scored` of `panel.with_risk`, and `grouped` of `peers.with_peer_groups`.

Analyses that compute quantiles or ranks scan their input several times. Pass them a persisted table, or materialize
the required columns first with `sources.scratch.materialize`.
"""
