"""Build the composite key that identifies the author of an edit."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def user_key(
    name: str = "runm", user_id: str = "ruid", ip_address: str = "ruip"
) -> Column:
    """Join name, id and IP address with '/', treating nulls as empty. Hidden users all get '//'."""
    parts = ", ".join(f"coalesce({part}, '')" for part in (name, user_id, ip_address))
    return F.expr(f"concat_ws('/', {parts})").alias("user_key")
