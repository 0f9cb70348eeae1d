SELECT Gender, Age, Position, Status, OfferStatus FROM candidates
