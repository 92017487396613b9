"""Writers: Parquet datasets replaced whole, by week or through a staged copy, and table maintenance."""
