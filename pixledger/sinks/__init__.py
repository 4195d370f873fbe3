"""Writers for outputs with no built-in Spark sink: objects with exact keys, and annotation documents."""
