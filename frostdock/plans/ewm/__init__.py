"""Labour minutes per worker from task headers and details in EWM, the newer warehouse system."""
