"""Named corpus jobs.  Each public function takes ``(spark, folder)`` – a
session and the folder that holds the corpus tables – and returns the report
or table as a DataFrame; ``*_job`` functions also write their outputs."""
