"""DataFrame-to-DataFrame transforms.

- ``staging``: normalize flat rows, unnest Fendt documents, attach fixes, pivot.
- ``unify``: the shared schema of both makers and the tracker enrichment.
- ``sequence``: per-key ordered sequences bucketed by day (previous row,
  session numbers) without sorting a whole key's history in one task.
- ``runs``: run detection, segment distances and the run summary.
- ``audit``: records, marks, lateness, repeats and validation of raw dumps.
- ``reports``: daily rollups, tracker runs, signal statistics, as-of matching.
- ``approx``: bottom-k distinct estimates and approximate percentiles.
- ``graph``: connected components and proximity clustering.
- ``stays``: stay-point detection.
- ``models``: least squares, anomaly scoring, work modes, k-means, forecasts.
- ``joins``: size-checked broadcast of lookup tables.
"""
