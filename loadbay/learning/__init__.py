"""Models trained on exports: column type inference, attribute group prediction and anomaly detection."""
