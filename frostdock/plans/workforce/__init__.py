"""WMS workforce analytics: activity, productivity, task durations and job profiles."""
