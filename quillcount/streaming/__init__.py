"""Record streams (Kafka or record files) and the streaming corpus job."""
