"""thermogrid: gridded daily weather mapped to administrative areas, and heatwave indicators, on Spark.

Layout:
    functions/  Column expressions (value parsing, missing-value rules, weighted means, geometry, projection)
    operators/  DataFrame -> DataFrame building blocks (episodes, heat definitions, spatial joins, diagnostics)
    sources/    readers and writers (raw text delivery, CSV, GeoJSON, partitioned tables)
    plans/      end-to-end jobs over a folder of input tables, one function per deliverable
    streaming/  the continuous form of the weather cleaning
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
