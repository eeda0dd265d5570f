"""Named jobs over the payment tables. Each takes ``(spark, root)``, where ``root`` is the folder
holding the tables, and returns a DataFrame; jobs that write (stores, archives, models) put their
output under the session's checkpoint folder and return what they wrote."""
