"""deskpulse: support-desk analytics for an investment platform, on Apache Spark."""
