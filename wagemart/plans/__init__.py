"""Job entry points, each with the signature `job(spark, folder) -> DataFrame`.

`folder` contains the raw tables. Jobs that need only the facts also accept the path of a published
warehouse. Jobs that write output take a `target`, which defaults to scratch space. The `sql` folder
contains a reference query for each job with an exact result; see `statements`.
"""
