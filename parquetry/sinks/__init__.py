"""Writers for Parquet datasets on file systems and object stores."""
